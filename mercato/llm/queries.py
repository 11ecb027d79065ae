"""The operations of this subpackage, applied to a folder of corpus tables.

Every function takes a session and the folder, reads ``<folder>/<table>.parquet`` and
returns a DataFrame.  Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (conversation_trie, exact_dedup, filter_audit, known_licences, licences,
                         mixing, packing, passages, sharding, simhash, token_files, toxicity,
                         url_trust, vector_search)
from mercato.llm.storage import stored
from mercato.llm.words import word_count, word_list
from mercato.session import new_run_dir
from mercato.sources.tables import read_table

# Marks the end of a document in its token ids.
END_ID = 2

# Sections of the web that the corpus takes or leaves out, whatever links to them.
URL_RULES = [
    url_trust.Rule(url_trust.ALLOW, "com"),
    url_trust.Rule(url_trust.BLOCK, "example.com", "/en/"),
    url_trust.Rule(url_trust.ALLOW, "www.example.com", "/en/"),
    url_trust.Rule(url_trust.BLOCK, "net", "/es/"),
    url_trust.Rule(url_trust.BLOCK, "net", "/fr/"),
]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and report from the files what each one holds."""
    path = new_run_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), path,
                             _tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"),
                                    _tokenizer("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays and how many there are."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a mix of all sources, and count from it how many words of each document it takes."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    planned = mixing.plan_mix(documents, word_count(F.col("text")))
    plan = ["doc_id", "size", "source_size", "target"]
    drawn = mixing.mixed_documents(planned).groupBy(*plan).agg(
        F.sum(word_count(F.col("text"))).alias("taken"), F.sort_array(F.collect_list("draw.shard")).alias("shards"))
    left = planned.where(F.size("draws") == 0).select(
        *plan, F.lit(0).cast("bigint").alias("taken"), F.array().cast("array<int>").alias("shards"))
    return drawn.unionByName(left)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents consist of or refer to."""
    return licences.scan_licences(read_table(spark, folder, "documents"),
                                  known_licences.LICENCES, known_licences.NOTICES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How severe the toxic language of each document is, learned from the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train(documents, read_table(spark, folder, "labels"))
    return toxicity.severity(documents.select("doc_id", "text"), model).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the passages that repeat earlier ones."""
    return passages.remove_repeated_passages(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the corpus may take, by rules on their address and links between hosts."""
    judged = url_trust.judge_pages(read_table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = vector_search.quantised(read_table(spark, folder, "embeddings"))
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, and what processing it once saves."""
    paths = conversation_trie.prefixes(turns, conversations)
    ends = conversation_trie.end_digests(paths)
    return conversation_trie.trie_nodes(paths).join(ends, ["high", "low"], "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every order, for each language.

    A: fewer than 100 words, B: under 80 % distinct words, C: over 10 % capital letters,
    D: a character that hints at code or tables, E: a copy of a text with a smaller id.
    """
    text, words = F.coalesce("text", F.lit("")), F.size("words")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    split = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"), word_list(text).alias("words"))
    failed = stored(split.select(
        "doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"), (words < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * words).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D")), "filter-results")
    judged = filter_audit.later_copies(failed, name="E").join(labels, "doc_id", "left")
    return filter_audit.audit_filters(judged, {name: F.col(name) for name in "ABCDE"}, F.col("lang"),
                                      {"good": F.col("good"), "toxic": F.col("toxic")})


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as 24 shards of nearly equal size, and report from the files where each lies."""
    documents, path = read_table(spark, folder, "documents"), new_run_dir(spark, "shards")
    sharding.write_shards(documents, path, shards=24)
    text = F.col("document.text")
    return sharding.read_shards(spark, path, documents.schema).select(
        "document.doc_id", sharding.text_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
