"""The main text of web pages: their articles without menus, notices, comments and other parts.

A conditional random field labels the sequence of a page's blocks.  It learns
from pages that name their article by an ``article`` or ``main`` element, and
from the same blocks laid out anew, with other elements and names in use on the
web, so that it also knows pages that name nothing or name it otherwise.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestrends.llm.chain_field import ChainField
from salestrends.llm.page_blocks import Block, page_blocks
from salestrends.sources.tables import read_table

# Pages to learn from, and the longest of them.
TRAINING_PAGES = 150
TRAINING_BYTES = 200_000
# Blocks of such a page to learn from, and of each kind that are laid out anew.
LEARNED = 60
LAID_OUT = 25
# Paths whose score a worker remembers.
REMEMBERED = 100_000

# Containers of an article, by element and name.
ARTICLES = [
    "<article>", "<main>", "<div> content", "<div> article", "<div> article body", "<div> post", "<div> post content", "<div> entry",
    "<div> entry content", "<div> story", "<div> story body", "<div> main", "<div> text", "<section> content", "<section> article",
    "<div>", "<div> page", "<td>", "<main> content", "<article> post", "<div> main content", "<div> prose", "<div> document",
]
# Containers of everything else.
OTHERS = [
    "<nav>", "<nav> menu", "<ul> nav", "<ul> menu", "<div> nav", "<div> navigation", "<div> navbar", "<div> menu", "<div> breadcrumb",
    "<header>", "<div> header", "<div> masthead", "<div> topbar", "<div> page header", "<footer>", "<div> footer", "<div> copyright",
    "<div> legal", "<aside>", "<div> sidebar", "<div> side", "<div> widget", "<div> related", "<div> related post", "<div> recommended",
    "<div> popular", "<div> trending", "<div> more", "<div> ad", "<div> advert", "<div> advertisement", "<div> sponsor", "<div> sponsored",
    "<div> promo", "<div> promotion", "<div> banner", "<section> ad", "<div> notice", "<div> cookie", "<div> cookie notice",
    "<div> cookie banner", "<div> consent", "<div> gdpr", "<div> alert", "<div> popup", "<div> modal", "<div> overlay", "<dialog>",
    "<div> paywall", "<form>", "<div> form", "<div> newsletter", "<div> subscribe", "<div> signup", "<div> login", "<div> search",
    "<search>", "<div> comment", "<section> comment", "<ol> comment", "<ul> comment list", "<div> user comment", "<div> post comment",
    "<div> disqu", "<div> reply", "<div> discussion", "<div> review", "<div> response", "<div> share", "<div> social", "<div> follow",
    "<div> tag", "<div> pagination", "<div> pager", "<div> toolbar", "<button>", "<select>", "<menu>", "<section> comment thread",
]
# Elements and names that mark a part as other than the article, wherever they stand.
OTHER_WORDS = frozenset(word for part in OTHERS for word in part.split()) - frozenset(
    "<div> <section> <ul> <ol> page post list user side more review response tag thread".split()
)


def text_features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    sentence = block.text[-1] in ".!?…。\"'»”"
    return ["any", f"words {min(words.bit_length(), 7)}", f"linked {4 * block.linked // len(block.text)}", f"sentence {sentence}"]


def labelled(blocks: list[Block]) -> list[int] | None:
    """1 for blocks of the article where a page names it; None where it doesn't."""
    if not any("<article>" in b.path or "<main>" in b.path for b in blocks):
        return None
    return [int(("<article>" in b.path or "<main>" in b.path) and OTHER_WORDS.isdisjoint(b.path)) for b in blocks]


def laid_out(blocks: list[Block], labels: list[int], rng: random.Random) -> tuple[list[Block], list[int]]:
    """The same texts in another layout: an article, and other parts before, in and after it."""
    article = [b for b, label in zip(blocks, labels, strict=True) if label][:LAID_OUT]
    rest = [b for b, label in zip(blocks, labels, strict=True) if not label][:LAID_OUT]
    page = rng.choice([[], ["<div>"], ["<div>", "page"], ["<div>", "container"], ["<table>", "<tr>"]])
    inside = [*page, *rng.choice(ARTICLES).split()]
    found: list[tuple[Block, int]] = []

    def other(within: list[str]) -> None:
        # Notices and comments read like an article.
        source = article if article and rng.random() < 0.6 else rest
        path = (*within, *rng.choice(OTHERS).split())
        for _ in range(rng.randint(1, 3) if source else 0):
            block = rng.choice(source)
            found.append((block._replace(path=(*path, rng.choice(["<p>", "<li>", "<div>"]))), 0))

    for _ in range(rng.randint(1, 4)):
        other(page)
    for block in article:
        own = block.path[-1] if block.path and block.path[-1].startswith("<h") else rng.choice(["<p>", "<p>", "<p>", "<li>", "<td>"])
        found.append((block._replace(path=(*inside, own)), 1))
        if rng.random() < 0.3:
            other(inside)
    for _ in range(rng.randint(1, 4)):
        other(rng.choice([page, inside]))
    return [b for b, _ in found], [label for _, label in found]


# Two pages made up for this purpose: the model also knows layouts where the table has no page to learn from.
SAMPLE_PAGES = [
    "<nav><a href=/>Home</a><li><a href=/n>News</a></nav><main><h1>Rain returns to the coast</h1><p>After nine dry weeks, clouds came in"
    " from the west on Monday.<p>Farmers were glad, they said.</main><footer>&copy; The Coast Paper</footer>",
    "<header><a href=/>Start</a></header><article><h1>How to keep a sourdough alive</h1><p>Feed it once a day with equal parts of flour and"
    " water.<p>Be patient.</article><aside>Buy our flour now</aside><footer><a href=/i>Imprint</a></footer>",
]


def train(pages: Iterable[str], layouts: int = 3) -> ChainField:
    """A model from the pages that name their article, each also in ``layouts`` other layouts."""
    rng, known = random.Random(11), []
    for html in [*SAMPLE_PAGES * 75, *pages]:
        blocks = list(page_blocks(html))
        labels = labelled(blocks)
        if labels:
            known += [(blocks[:LEARNED], labels[:LEARNED]), *(laid_out(blocks, labels, rng) for _ in range(layouts))]
    return ChainField().fit([([[*set(b.path), *text_features(b)] for b in blocks], labels) for blocks, labels in known if blocks])


class Extractor:
    """The main text of one page after another."""

    def __init__(self, model: ChainField):
        self.model, self.paths = model, {}

    def path_score(self, path: tuple[str, ...]) -> float:
        found = self.paths.get(path)
        if found is None:
            if len(self.paths) >= REMEMBERED:
                self.paths.clear()
            found = self.paths[path] = self.model.score(set(path))
        return found

    def text(self, html: str) -> str:
        blocks = list(page_blocks(html))
        labels = self.model.decode([self.path_score(b.path) + self.model.score(text_features(b)) for b in blocks])
        return "\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label)


def training_pages(pages: DataFrame, most: int = TRAINING_PAGES, longest: int = TRAINING_BYTES) -> list[str]:
    """At most ``most`` different pages of up to ``longest`` bytes, those whose content has the smallest hash."""
    fits = pages.select("html", F.xxhash64("html").alias("hash")).where(F.octet_length("html").between(1, longest))
    # The hashes are drawn first, so that no page but the chosen ones reaches the driver.
    drawn = [row.hash for row in fits.select("hash").distinct().orderBy("hash").limit(most).collect()]
    chosen = fits.where(F.col("hash") <= max(drawn, default=0)).groupBy("hash").agg(F.min("html").alias("html"))
    return [row.html for row in chosen.orderBy("hash").limit(most).collect()]


def extract_text(pages: DataFrame, model: ChainField) -> DataFrame:
    """All rows of ``pages`` with the main text of ``html`` in ``text``, which replaces a column of that name.

    Blocks follow each other on lines of their own; a page without an article,
    an empty and a null one have an empty text.  Repeated rows stay.
    """
    source = pages.drop("text")
    names = source.columns

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = Extractor(model)
        for batch in batches:
            found = pa.array([extractor.text(html.as_py() or "") for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), found], [*names, "text"])

    return source.mapInArrow(extract, source.withColumn("text", F.lit("")).schema)


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every crawled page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = extract_text(pages, train(training_pages(pages)))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
