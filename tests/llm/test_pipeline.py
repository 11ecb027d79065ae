"""The stages of the corpus pipeline on made-up documents with missing and shared ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from mercato.sources.tables import table_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _prose(rng, words):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """The insult is a placeholder made up for the test."""
    rng = random.Random(1)
    long, common = _prose(rng, 2000), [f"c{i}" for i in range(100)]
    rows = [(i, " ".join(rng.choices(common, k=60)) + " zonk zonk" * (i % 4 == 0)) for i in range(400)]
    rows += [(1001, "Same text"), (1002, "same TEXT"), (None, long), (1003, long + " end"), (1003, _prose(rng, 50)), (1004, None)]
    return rows


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "ab"[len(t or "") % 2], len(t or "")) for i, t in rows], SCHEMA)


def test_toxic_documents_go(spark, texts, scratch_dir):
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 200)], "doc_id bigint, toxic int").write.parquet(
        table_path(scratch_dir, "labels"))
    kept = corpus_pipeline.drop_toxic(spark, _docs(spark, texts), scratch_dir)
    assert sorted(map(str, (r.text for r in kept.collect()))) == sorted(str(t) for _, t in texts if "zonk" not in (t or ""))


def test_one_copy_of_each_text_stays(spark, texts):
    kept = corpus_pipeline.drop_exact_copies(spark, _docs(spark, texts), "").collect()
    assert len(kept) == len(texts) - 1 and 1001 not in {r.doc_id for r in kept}


def test_near_duplicates_go_by_row(spark, texts):
    """One near-duplicate has no id, the other shares its id with a different text."""
    kept = corpus_pipeline.drop_near_duplicates(spark, _docs(spark, texts), "").collect()
    long = [r for r in kept if len(r.text or "") > 5000]
    assert len(long) == 1 and texts[-2][1] in {r.text for r in kept}
    assert len(kept) == len(texts) - 2


def test_mixing_keeps_the_columns_and_packing_every_document(spark, texts):
    docs = _docs(spark, texts)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert mixed.where("n_chars != length(text)").count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {i for i, _ in texts}
