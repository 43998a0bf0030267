"""Each operator on small odd tables, against a direct computation of the same result."""

import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salestrends.llm import language_model
from salestrends.llm.contamination import find_passages
from salestrends.llm.gru import CLASS_SIZE, HIDDEN, RARE_CLASSES, TRUNCATED, WORDS, GatedModel, Trainer, sums_by_token
from salestrends.llm.huffman import STRIDE, Code, code_lengths
from salestrends.llm.labelled import fold_of
from salestrends.llm.language_model import score_documents
from salestrends.llm.mixing import cycled_weights, mix_sources
from salestrends.llm.neighbours import nearest_neighbours
from salestrends.llm.sharding import shuffle_into_shards
from salestrends.llm.simhash import drop_near_duplicates, near_duplicates
from salestrends.llm.token_files import read_token_files, write_token_files
from salestrends.llm.tokens import count_tokens
from salestrends.session import new_run_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_hold_every_row_once(spark, docs):
    placed = shuffle_into_shards(docs.withColumn("shard", F.lit("clash")), 3, new_run_dir(spark, "test"), bucket_bytes=1000)
    rows = placed.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(3)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffle_into_shards(docs.limit(0), 3, new_run_dir(spark, "test")).count() == 0


def test_mix_meets_capped_targets(spark):
    rows = [(n, "w " * (n % 7 + 1), s) for s, size in (("a", 900), ("b", 300), ("c", 20), (None, 50)) for n in range(size)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(docs, cycled_weights(docs)).toPandas()
    assert len(mixed) == len(rows) and mixed.repeats.max() <= 3
    total = mixed["size"].sum()
    for _, own in mixed.groupby("source", dropna=False):
        assert own.target.iloc[0] <= 3 * own.source_size.iloc[0]
        assert abs((own["size"] * own.repeats).sum() - own.target.iloc[0]) <= own["size"].max()
    assert mixed.groupby("source", dropna=False).target.first().sum() == pytest.approx(total)
    empty = docs.limit(0)
    assert mix_sources(empty, cycled_weights(empty)).count() == 0


def test_near_duplicates_are_what_fingerprints_link(spark, docs):
    found = near_duplicates(docs, 4, 4).toPandas()
    prints = found.fingerprint.to_numpy().view(np.uint64)
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j in range(len(prints)) if bin(int(a) ^ int(prints[j])).count("1") <= 4) for a in prints]
    for g in set(group):
        own = found[[x == g for x in group]]
        assert own.component_id.nunique(dropna=False) == 1
        assert own.component_id.isna().all() or own.component_id.iloc[0] == own.doc_id.min()
    kept = drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_passages_are_found_where_they_occur(spark, docs, block_bytes):
    items = [(1, "Jumps over the lazy dog, while seven wise owls watch!"), (2, "ünï cödé"), (3, None), (3, "?!"), (4, "not in any text")]
    items += [(5, "brown fox jumps over the lazy dog while seven wise owls watch from")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_passages(docs, table, block_bytes=block_bytes).collect()
    assert len(found) == docs.count()
    for row in found:
        words, hit, ids = WORD.findall(lower(row.text)), set(), set()
        for item_id, text in items:
            own = WORD.findall(lower(text))
            width = min(10, len(own))
            for window in [own[n : n + width] for n in range(len(own) - width + 1) if own]:
                for at in [n for n in range(len(words) - width + 1) if words[n : n + width] == window]:
                    hit.update(range(at, at + width))
                    ids.add(str(item_id))
        assert {n for s in row.hit_spans for n in range(s.start, s.end)} == hit
        assert row.item_ids == sorted(ids) and row.n_words == len(words)


def test_token_counts_are_the_librarys(spark, docs):
    path = tokenizer("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for row in count_tokens(docs, path, batch_bytes=100).collect():
        assert row.n_tokens == len(whole.encode(row.text or "", add_special_tokens=False).ids)


def test_token_files_round_trip(spark, docs):
    path, folder = tokenizer("byte_bpe_50k.json"), new_run_dir(spark, "test")
    write_token_files(docs, path, folder, end_id=2)
    whole = Tokenizer.from_file(path)
    want = [(r.doc_id, [*whole.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in docs.collect()]
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, np.frombuffer(r.ids, "<u4").tolist())) for r in rows)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:n]) for n in range(len(rows))]
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)


def test_huffman_codes_are_bounded_and_complete():
    rng = np.random.default_rng(1)
    counts = np.zeros(5000, np.int64)
    used = rng.choice(5000, 3000, replace=False)
    counts[used] = (rng.pareto(0.5, 3000) + 1).astype(np.int64)
    lengths = code_lengths(counts, 13)
    assert lengths.max() <= 13 and (2.0 ** -lengths[used].astype(float)).sum() == pytest.approx(1)
    ids, ends = rng.choice(used, 4000), np.array([1, 700, 4000])
    packed, _, begins = Code(lengths).pack(ids, ends)
    for start, end in ((0, 1), (1, 700), (700, 4000)):
        assert (Code(lengths).unpack(packed, begins[start:end:STRIDE]).reshape(-1)[: end - start] == ids[start:end]).all()


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(800, 16)).astype("f4")
    vectors[40:60] = 3 * vectors[40]  # Copies that are longer than the rest, so each is nearest to the others.
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (None, vectors[0].tolist()), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 40 = 0"), k=10, shard_rows=300).toPandas()
    right = 0
    for query in range(0, 800, 40):
        scores = vectors.astype("f8") @ vectors[query].astype("f8")
        order = [n for n in np.lexsort((np.arange(800), -scores)) if n != query][:10]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, scores[own.vec_id])
        right += len(set(order) & set(own.vec_id))
    assert right >= 0.9 * 200
    assert found[found.query_id == 40].vec_id.tolist()[:5] == [41, 42, 43, 44, 45]


def test_likelihood_beats_word_frequency(spark):
    rng = np.random.default_rng(3)
    tongues = [[f"{t}{n}" for n in range(60)] for t in "xy"]
    texts = [" ".join(rng.choice(tongues[n % 2], 80)) for n in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (998, None), (999, "never seen")], "doc_id bigint, text string")
    found = score_documents(docs, F.col("doc_id") % 5 != 1, new_run_dir(spark, "test")).toPandas().set_index("doc_id")
    counts = Counter(w for n, t in [*enumerate(texts), (998, ""), (999, "never seen")] if n % 5 != 1 for w in [*t.split(), "\n"])
    size = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for n in (1, 2, 6):
        assert found.base_score[n] == pytest.approx(sum(np.log10((counts[w] + 0.5) / size) for w in [*texts[n].split(), "\n"]))
    held = found[(found.index % 5 == 1) & (found.index < 300)]
    assert held.score.sum() > held.base_score.sum() and found.n_tokens[998] == 1 and (found.score < 0).all()


def test_likelihood_learns_from_the_ends_of_long_texts(spark):
    rng = np.random.default_rng(4)
    # Any word follows any other, until "w0 w1" is repeated to the end.
    texts = [" ".join([*(f"w{n}" for n in rng.integers(0, 20, 160)), *["w0", "w1"] * 20]) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = score_documents(docs, F.col("doc_id") % 5 != 1, new_run_dir(spark, "test")).where("doc_id % 5 = 1").toPandas()
    assert (found.score - found.base_score).mean() > 10


def test_likelihood_learns_enough_from_few_texts(spark):
    # Each text counts through the same circle of words from another place.
    texts = [" ".join(f"w{(first + n) % 20}" for n in range(20)) for first in np.random.default_rng(6).integers(0, 20, 100)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").coalesce(1)
    found = score_documents(docs, F.col("doc_id") % 5 != 1, new_run_dir(spark, "test")).where("doc_id % 5 = 1").toPandas()
    assert found.score.mean() > -4


@pytest.mark.parametrize("rows", [[], [(1, "only held out"), (1, "only held out"), (None, None)]])
def test_likelihood_without_training_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = score_documents(docs, F.lit(False), new_run_dir(spark, "test")).collect()
    assert len(found) == len(rows)
    assert all(r.n_known == r.train_tokens == r.base_score == r.score == 0 and r.n_tokens in (1, 4) for r in found)


def test_likelihood_of_odd_documents(spark, docs):
    odd = docs.withColumns({"text": F.substring("text", 1, 3000), "n_tokens": F.lit("clash"), "row": F.lit(1), "part": F.lit(2)})
    found = score_documents(odd, F.lit(True), new_run_dir(spark, "test")).collect()
    want = [(repr(r.doc_id), len((r.text or "").split()) + 1) for r in odd.collect()]
    assert sorted((repr(r.doc_id), r.n_tokens) for r in found) == sorted(want)
    assert all(r.n_known == r.n_tokens and r.train_tokens == sum(n for _, n in want) for r in found)


def test_passes_follow_from_the_number_of_words_alone():
    assert [language_model.passes(n) for n in (0, 1, 200_000, 600_000, 10**12)] == [0, 120, 3, 1, 1]


def test_scoring_a_long_text_takes_memory_in_proportion():
    model = GatedModel.untrained(np.ones(WORDS + RARE_CLASSES))
    texts = [np.ones(20_000, np.int16), *[np.ones(3, np.int16)] * 300]
    tracemalloc.start()
    scores = model.score(texts, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(x) for x in scores] == [len(x) for x in texts] and peak < 25e6


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(8)
    model = GatedModel.untrained(np.ones(WORDS + RARE_CLASSES))
    model.to_class[...], model.to_word[:2] = rng.normal(0, 0.3, model.to_class.shape), rng.normal(0, 0.3, model.to_word[:2].shape)
    states, targets = rng.normal(size=(40, HIDDEN)), rng.integers(0, 2 * CLASS_SIZE, 40)
    gradients = [np.zeros_like(states), *(np.zeros(p.shape) for p in model.parameters()[2:])]
    model.log_probabilities(states, targets, gradients)
    for array, gradient, place in [
        (states, gradients[0], (3, 5)), (model.to_class, gradients[1], (4, 1)), (model.class_bias, gradients[2], (1,)),
        (model.to_word, gradients[3], (1, 2, 3)), (model.word_bias, gradients[4], (0, 7)),
    ]:
        kept, sums = array[place], []
        for moved in (kept + 0.01, kept - 0.01):
            array[place] = moved
            sums.append(model.log_probabilities(states, targets).sum(dtype="f8"))
        array[place] = kept
        assert (sums[0] - sums[1]) / 0.02 == pytest.approx(gradient[place], abs=0.02)


def test_rows_are_summed_by_token():
    rng = np.random.default_rng(9)
    for tokens in (np.zeros(37, np.int16), np.arange(5)[::-1], rng.zipf(1.3, 900).clip(max=300).astype(np.int16)):
        rows, want = rng.normal(size=(len(tokens), 6)), np.zeros((301, 6))
        np.add.at(want, tokens, rows)
        used, sums = sums_by_token(rows, tokens)
        assert used.tolist() == sorted(set(tokens.tolist())) and np.allclose(sums, want[used])


@pytest.mark.parametrize("moved", [-500, 0, 500])
def test_probabilities_do_not_change_with_a_shift_of_all_logits(moved):
    rng = np.random.default_rng(10)
    model = GatedModel.untrained(rng.integers(1, 100, WORDS + RARE_CLASSES))
    states, targets = rng.normal(size=(50, HIDDEN)).astype("f4"), rng.integers(0, WORDS + RARE_CLASSES, 50)
    want = model.log_probabilities(states, targets)
    model.class_bias += moved
    model.word_bias += moved
    assert np.allclose(model.log_probabilities(states, targets), want, atol=1e-3)


def test_training_reads_whole_texts_with_one_state():
    class Watched(Trainer):
        def window(self, state, tokens, begins, known):
            seen.append((state, tokens, known))
            return super().window(state, tokens, begins, known)

    rng, seen = np.random.default_rng(5), []
    model = GatedModel.untrained(np.ones(WORDS + RARE_CLASSES))
    texts = [np.append(rng.integers(1, WORDS, n), 0) for n in (3 * TRUNCATED, 5, 0, 2 * TRUNCATED + 7, 40)]
    Watched(model, rate=0).learn(texts, 0)
    learned = np.concatenate([tokens[1:][known] for _, tokens, known in seen])
    assert sorted(learned) == sorted(np.concatenate(texts))
    state = np.zeros((1, HIDDEN), "f4")
    for token in [0, *texts[0][: TRUNCATED - 1]]:
        state, _ = model.step(state, np.array([token]))
    assert np.isclose(seen[1][0], state, atol=1e-5).all(axis=1).any()


def test_folds_follow_the_ids_checksum(spark):
    for row in spark.range(20).select("id", fold_of("id").alias("fold")).collect():
        assert row.fold == zlib.crc32(str(row.id).encode()) % 5
