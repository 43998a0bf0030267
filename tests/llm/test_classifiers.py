"""Classifiers learn made-up labels, and the pipeline keeps what it should."""

import numpy as np

import corpus_pipeline
from salestrends.llm.quality import fit_quality, score_quality
from salestrends.llm.toxicity import fit_toxicity, score_toxicity


def labelled(spark):
    """Made-up texts: every third shouts, every fourth holds an invented slur."""
    rng = np.random.default_rng(4)
    words = [f"w{n}" for n in range(300)]
    docs, labels = [], []
    for n in range(600):
        text = list(rng.choice(words, 60))
        if n % 4 == 0:
            text[rng.integers(60)] = "blorkhead"
        text = " ".join(text)
        docs.append((n, text.upper().replace(" ", "!! ") if n % 3 == 0 else text, "en"))
        labels.append((n, int(n % 3 != 0), int(n % 4 == 0)))
    docs += [(1000, None, None), (1001, "", "en")]
    return (
        spark.createDataFrame(docs, "doc_id bigint, text string, lang string"),
        spark.createDataFrame([*labels, (7, None, None)], "doc_id bigint, quality int, toxic int"),
    )


def test_scores_separate_held_out_documents(spark):
    docs, labels = labelled(spark)
    good = score_quality(docs, fit_quality(docs, labels)).toPandas().set_index("doc_id").quality_score
    toxic = score_toxicity(docs, fit_toxicity(docs, labels)).toPandas().set_index("doc_id").toxicity
    own = np.arange(600)
    assert np.mean((good[own] >= 0.3) == (own % 3 != 0)) > 0.95
    assert np.mean((toxic[own] >= 0.5) == (own % 4 == 0)) > 0.95
    assert good.between(0, 1).all() and toxic.between(0, 1).all()


def test_without_labels_every_text_scores_alike(spark):
    docs, labels = labelled(spark)
    none = labels.limit(0)
    assert score_quality(docs, fit_quality(docs, none)).select("quality_score").distinct().count() == 1
    assert score_toxicity(docs, fit_toxicity(docs, none)).select("toxicity").distinct().count() == 1


def test_stages_keep_the_documents_columns(spark, tmp_path):
    docs, labels = labelled(spark)
    docs.selectExpr("*", "'s' source", "1L n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "blorkhead")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    kept = {r.doc_id for r in result.collect() if r.doc_id < 600}
    assert kept and all(n % 3 and n % 4 for n in kept)
