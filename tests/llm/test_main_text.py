"""Page text against hand-written pages, and the random field against sums over all labellings."""

import itertools

import numpy as np
import pytest

from salestrends.llm.chain_field import ChainField, marginals
from salestrends.llm.main_text import extract_text, main_text_job, train
from salestrends.llm.page_blocks import page_blocks


def texts_of(html):
    return [b.text for b in page_blocks(html)]


def test_blocks_of_messy_markup():
    assert texts_of("<p>a <b>b<br>c</b>&amp;&lt;<p title='x>y'>d\n\t &nbsp;e</div>f") == ["a b c&<", "d e", "f"]
    assert texts_of("x<script>var a='</p>';</script>y<!-- <p>no</p> --><style>p{}</style>z<p") == ["xyz"]
    assert texts_of("") == texts_of("<p> </p>") == []
    assert texts_of("1 < 2 <!DOCTYPE html>and <p it's>so") == ["1 < 2 and", "so"]


def test_paths_hold_tags_and_names():
    html = "<div class='userComments big' id=x1><li>a<li>b</div><p>c"
    assert [b.path for b in page_blocks(html)] == [
        ("<div>", "user", "comment", "big", "x", "<li>"),
        ("<div>", "user", "comment", "big", "x", "<li>"),
        ("<p>",),
    ]


def labellings(scores, follow):
    for labels in itertools.product((0, 1), repeat=len(scores)):
        own = sum(s for s, label in zip(scores, labels) if label)
        yield labels, own + sum(follow[a, b] for a, b in zip(labels, labels[1:]))


def test_field_agrees_with_all_labellings():
    rng = np.random.default_rng(2)
    for size in (1, 2, 7):
        scores, follow = rng.normal(0, 2, size), rng.normal(0, 1, (2, 2))
        model = ChainField()
        model.follow = follow
        every = list(labellings(scores, follow))
        assert model.decode(scores.tolist()) == list(max(every, key=lambda x: x[1])[0])
        weights = np.exp([x for _, x in every])
        share = weights / weights.sum()
        padded = np.concatenate([scores, [5.0, -3.0]])[None]
        found, pairs = marginals(padded, follow, np.arange(size + 2)[None] < size)
        assert np.allclose(found[0, :size], share @ np.array([labels for labels, _ in every]))
        wanted = np.zeros((2, 2))
        for (labels, _), p in zip(every, share):
            for a, b in zip(labels, labels[1:]):
                wanted[a, b] += p
        assert np.allclose(pairs, wanted)


# Pages made up for this test, in layouts and with names that the training pages lack.
ARTICLE = "<h1>Title here</h1><p>First words of a story &amp; more.</p>{}<p>Short.</p>"
PAGES = {
    "plain": "<article>" + ARTICLE + "</article>",
    "framed": "<nav><a href=/>Home</a></nav><div class=ad>Buy this now.</div><main>" + ARTICLE + "</main><footer>&copy; us</footer>",
    "named": "<div class=cookie-notice>We use cookies to make this work.</div><div id=main-content>" + ARTICLE
    + "</div><div class=sidebar><p>Read another good story too.</p></div><section id=comments><p>I liked this a lot, thank you.</p></section>",
}
INSIDE = "<aside><p>Join our readers today.</p></aside>"


@pytest.fixture(scope="module")
def model():
    return train([])


@pytest.mark.parametrize("name", PAGES)
@pytest.mark.parametrize("inside", ["", INSIDE])
def test_article_alone_is_kept(spark, model, name, inside):
    pages = spark.createDataFrame([(PAGES[name].format(inside), "old", 1)], "html string, text string, path int")
    (row,) = extract_text(pages, model).collect()
    assert row.text == "Title here\nFirst words of a story & more.\nShort." and row.path == 1


def test_odd_pages(spark, tmp_path):
    long = "<article>" + "<p>word word.</p>" * 50_000 + "</article>"
    rows = [(1, None, None), (2, "u", ""), (3, "u", long), (3, "u", long), (None, "u", "<main>a sentence.</main>"), (5, "u", "<nav>menu</nav>")]
    schema = "page_id bigint, url string, html string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "some/pages.parquet"))
    found = sorted(map(tuple, main_text_job(spark, str(tmp_path / "some")).collect()), key=repr)
    text = "\n".join(["word word."] * 50_000)
    want = [(1, None, "", 0), (2, "u", "", 0), (3, "u", text, len(text)), (3, "u", text, len(text)), (5, "u", "", 0), (None, "u", "a sentence.", 11)]
    assert found == sorted(want, key=repr)
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none/pages.parquet"))
    assert main_text_job(spark, str(tmp_path / "none")).count() == 0
