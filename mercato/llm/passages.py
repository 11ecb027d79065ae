"""Remove passages that repeat within or across documents.

Texts are cut into sentences, and every run of consecutive sentences that reaches a number of
words is hashed.  Of equal runs anywhere in the corpus the first stays, and the sentences that
the others cover are removed.  Words are compared without regard to case and spacing.

Text without punctuation has no sentences, and a copied passage may begin inside one.  So a
sentence also ends after one word in ``WORDS_PER_CUT``, chosen by the word's own hash.  As
every border follows from the word before it, copies are cut alike wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.session import new_run_dir
from mercato.sources.files import delete_tree

WORDS_PER_CUT = 8
_RUN_SCHEMA = "doc_id bigint, text_key bigint, first int, last int, run bigint, again boolean"
# An odd number and its inverse modulo 2^64: the hash of a run is a sum of powers of it.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _WordHashes(dict):
    """Hashes of the words that were asked for; odd if a sentence ends after the word."""

    def __missing__(self, word: str) -> int:
        import xxhash

        value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        ends = word[-1] in ".!?" or value % (2 * WORDS_PER_CUT) < 2
        self[word] = value = value & ~1 | ends
        return value


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def sentence_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and hash of the shortest runs of sentences with ``min_words`` or more words.

    There is one run from each sentence on and one up to each, as far as the text reaches.
    """
    count = len(words)
    ends = np.union1d(np.flatnonzero(words & np.uint64(1)) + 1, [count])
    starts = np.append(0, ends[:-1])
    onward = np.searchsorted(ends, starts + min_words)
    back = np.searchsorted(starts, ends - min_words, "right") - 1
    reached, begun = onward < len(ends), back >= 0
    first = np.concatenate([starts[reached], starts[back[begun]]])
    last = np.concatenate([ends[onward[reached]], ends[begun]])
    first, last = np.divmod(np.unique(first * (count + 1) + last), count + 1)
    sums = np.append(np.uint64(0), np.cumsum(words * _powers(_BASE, count), dtype=np.uint64))
    hashes = (sums[last] - sums[first]) * _powers(_INVERSE, count)[first]
    return first, last, hashes ^ hashes >> np.uint64(32)


def _hash_runs(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                known, rows = _WordHashes(), []
                for doc, key, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text_key", "text"))):
                    words = (text or "").lower().split()
                    if len(words) < min_words:
                        continue
                    first, last, runs = sentence_runs(
                        np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), min_words)
                    _, earliest, which = np.unique(runs, return_index=True, return_inverse=True)
                    rows.append((np.full(len(runs), doc), np.full(len(runs), key), first.astype(np.int32),
                                 last.astype(np.int32), runs.view(np.int64), first >= last[earliest][which]))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)],
                                                     ["doc_id", "text_key", "first", "last", "run", "again"])
    return run


def remove_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and the white space after them."""
    places = [m.start() for m in re.finditer(r"\S+", text)] + [len(text)]
    kept, at = [], 0
    for first, last in sorted(spans):
        if places[first] > at:
            kept.append(text[at:places[first]])
        at = max(at, places[last])
    return "".join([*kept, text[at:]])


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    """The stretches of words that ``spans`` cover together."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            covered = _merged(spans or [])
            texts.append(remove_words(text, covered) if covered else text)
            removed.append(sum(last - first for first, last in covered))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
            ["doc_id", "text", "removed_words"])


def remove_repeated_passages(docs: DataFrame, min_words: int = 25, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Columns doc_id, text without repeated passages, removed_words and changed.

    A passage repeats if a run of sentences with ``min_words`` or more words occurs more than
    once.  Its first occurrence, by document id and position, stays, also where a later one
    overlaps it.  Different texts that share an id count as one document, so what they have in
    common stays.  A NULL text stays NULL, and a document without an id stays whole.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"),
                        F.xxhash64(text_column).alias("text_key"))
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "sentence-runs")
    texts.where("doc_id is not null").mapInArrow(_hash_runs(min_words), _RUN_SCHEMA).write.parquet(path)
    runs = spark.read.schema(_RUN_SCHEMA).parquet(path)
    # Stored, so that the join deals out both sides anew and can split a common run.
    repeated = stored(runs.groupBy("run").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"))
                      .where("n > 1").drop("n"), "repeated-runs")
    later = runs.join(repeated, "run").where("again or doc_id != first_doc")
    spans = stored(later.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans")),
                   "repeated-spans")
    delete_tree(spark, path)
    cut = texts.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id bigint, text string, removed_words bigint")
    return cut.withColumn("changed", F.col("removed_words") > 0)
