"""Turn a folder of documents into packed training sequences.

``run`` applies the stages of ``STAGES`` in order to ``<folder>/documents.parquet``.  Each
stage works on all rows that the one before it kept and returns the columns of the documents,
except the last, which returns the packed pieces.  Results between stages are written to the
shared folder of the session, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import exact_dedup, mixing, packing, simhash, toxicity
from mercato.llm.queries import END_ID
from mercato.llm.storage import stored
from mercato.llm.words import word_count
from mercato.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model trained on the labelled ones finds toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.severity(docs, model).where("not toxic").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the first row, of each group of near-duplicates.

    Rows are told apart by a number of their own, as ids may be missing or shared.
    """
    numbered = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "rows")
    groups = simhash.near_duplicates(numbered.select("row", "document.text"), id_column="row")
    surplus = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("row")), "surplus")
    return numbered.join(surplus, "row", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for."""
    mixed = mixing.mixed_documents(mixing.plan_mix(docs, word_count(F.col("text"))))
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and join the documents into training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
