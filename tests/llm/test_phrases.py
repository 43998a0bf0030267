"""Collocations against a direct count of every phrase."""

import random
import re
from collections import Counter, defaultdict

from salestrends.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted_directly(rows, least, share, top):
    counts, totals, found = Counter(), Counter(), defaultdict(list)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = set()
    for (lang, *words), a in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i : i + k])
                if 100 * a >= share * counts[part]:
                    covered.add(part)
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in covered:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)
    )


def test_equals_a_direct_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases, "RUN_BYTES", 3000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(4)
    words = ["new", "York", "CITY", "of", "the", "a", "élan", "x\x01y", "one\ttwo", "0", "çà"]
    texts = [" ".join(rng.choices(words, range(11, 0, -1), k=rng.randrange(40))) for _ in range(400)]
    texts = [re.sub(" of", lambda _: rng.choice([" of", ", of", ".\n", "!? of "]), text) for text in texts]
    rows = [(text, rng.choice(["en", "en", "de", "a\nb", None])) for text in texts]
    rows += [("ha " * 5000, "en"), (None, "en"), ("", None), *[("the same text again", "fr")] * 40]
    try:
        docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n int, run string").repartition(5)
        found = phrases.collocations(docs, str(tmp_path / "all"), least=12, top=50).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == counted_directly(rows, 12, 80, 50)


def test_no_texts(spark, tmp_path):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs, str(tmp_path / "none")).count() == 0
    docs = spark.createDataFrame([(None, None), ("", "en"), ("., \n", "en")], "text string, lang string")
    assert phrases.collocations(docs, str(tmp_path / "blank")).count() == 0
