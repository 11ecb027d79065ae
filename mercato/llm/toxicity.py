"""Severity of toxic language by cumulative-link ordinal regression.

Texts are sets of words and word beginnings.  The model has one weight for each of the few
features that tell toxic texts from clean ones, and ordered thresholds between the severity
grades that all share these weights: P(grade > j) = sigmoid(score - threshold j).  A
document's severity is its expected grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored

_WORD = re.compile(r"\w+")
_BEGINNINGS = (3, 4, 5, 6, 7, 8)
GRADES = 3


def features(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and their first letters marked with ``*``."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for w in words for n in _BEGINNINGS if len(w) >= n}


@dataclass
class SeverityModel:
    """Weights of features and the thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def score(self, text: str | None) -> float:
        words = set(_WORD.findall((text or "").lower()))
        starts = self._starts
        found = set()
        for word in words:
            if word[:3] in starts:
                found.add(word)
                found.update(word[:n] + "*" for n in _BEGINNINGS if len(word) >= n)
        return sum(self.weights.get(f, 0.0) for f in sorted(found))

    @property
    def _starts(self) -> set[str]:
        if not hasattr(self, "_first_letters"):
            self._first_letters = {f.rstrip("*")[:3] for f in self.weights}
        return self._first_letters

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > j) for each score and threshold j."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def fit_thresholds(x: np.ndarray, grades: np.ndarray, steps: int = 600, rate: float = 0.05,
                   penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds with the highest likelihood of ``grades``.

    Gradient ascent with momentum-scaled steps (Adam) on the mean log-likelihood less a
    small penalty on the weights.  Thresholds stay in order because each is the one before
    plus a positive distance.
    """
    top = int(grades.max())
    values = np.concatenate([np.zeros(x.shape[1]), [0.0], np.zeros(top - 1)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, distances = values[:x.shape[1]], np.exp(values[x.shape[1] + 1:])
        thresholds = values[x.shape[1]] + np.append(0.0, np.cumsum(distances))
        below = 1 / (1 + np.exp(np.clip((x @ weights)[:, None] - thresholds, -500, 500)))
        below = np.hstack([np.zeros((len(x), 1)), below, np.ones((len(x), 1))])
        upper, lower = below[rows, grades + 1], below[rows, grades]
        chance = np.maximum(upper - lower, 1e-12)
        slope = np.zeros((len(x), top + 2))
        slope[rows, grades + 1] += upper * (1 - upper) / chance
        slope[rows, grades] -= lower * (1 - lower) / chance
        by_threshold = slope[:, 1:-1].mean(axis=0)
        gradient = np.concatenate([
            x.T @ (upper + lower - 1) / len(x) - penalty * weights, [by_threshold.sum()],
            np.cumsum(by_threshold[::-1])[::-1][1:] * distances])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        values = values + rate * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    distances = np.exp(values[x.shape[1] + 1:])
    return values[:x.shape[1]], values[x.shape[1]] + np.append(0.0, np.cumsum(distances))


def _add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(features(t.as_py())) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.list_(pa.string()))],
            ["doc_id", "toxic", "features"])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_features: int = 1000,
          id_column: str = "doc_id", text_column: str = "text") -> SeverityModel:
    """Fit the model on labelled documents.

    ``labels`` has the document id and ``toxic`` (0 or 1; other rows are ignored).  At most
    ``per_class`` documents of either label are used, chosen by a hash of their id, so the
    training data on the driver is bounded.  A feature takes part if it is in at least 5 times as
    large a share of the toxic texts as of the clean ones, by more than chance explains, so that
    words of a rare language count as well; ``max_features`` bounds their number, and the clearest
    come first.  Labels do not grade toxic documents.  They get
    grade 1 to 3 by how many toxic features they hold, in thirds.  Without both kinds of
    labels nothing can be learned, and every text scores as clean.
    """
    ranked = labels.where("toxic in (0, 1)").select(F.col(id_column).cast("bigint").alias("doc_id"),
                                                   "toxic")
    chosen = [ranked.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for c in (0, 1)]
    chosen = stored(chosen[0].unionByName(chosen[1]), "labelled-sample")
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    sample = stored(texts.join(chosen, "doc_id").select("doc_id", "toxic", "text")
                    .mapInArrow(_add_features, "doc_id bigint, toxic int, features array<string>"),
                    "labelled-features")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return SeverityModel({}, np.full(GRADES, 50.0))

    # A feature tells if it is in a larger share of the toxic texts than chance allows.
    toxic, clean = (F.sum((F.col("toxic") == c).cast("int")) for c in (1, 0))
    shares = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg((toxic / sizes[1]).alias("p"), (clean / sizes[0]).alias("q"), toxic.alias("n"))
              .withColumn("noise", F.sqrt((F.col("p") + F.col("q") + 0.001) * (1 / sizes[0] + 1 / sizes[1])))
              .withColumn("signal", (F.col("p") - F.col("q")) / F.col("noise"))
              .where("n >= 2 and p > 5 * q and signal > 1.5").orderBy(F.desc("signal"), "feature").limit(max_features))
    names = [r["feature"] for r in shares.collect()]
    if not names:
        return SeverityModel({}, np.full(GRADES, 50.0))
    held = sample.select("toxic", F.array_intersect("features", F.array(*map(F.lit, names))).alias("f"))
    rows = held.orderBy("toxic", "doc_id").collect()
    place = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, row in enumerate(rows):
        x[i, [place[f] for f in row["f"]]] = 1
    is_toxic, counts = np.array([r["toxic"] for r in rows]) == 1, x.sum(axis=1)
    thirds = np.quantile(counts[is_toxic], [1 / 3, 2 / 3])
    grades = np.where(is_toxic, 1 + np.searchsorted(thirds, counts, "left"), 0)
    weights, thresholds = fit_thresholds(x, grades)
    return SeverityModel(dict(zip(names, weights.tolist())), thresholds)


def severity(docs: DataFrame, model: SeverityModel, text_column: str = "text",
             least_chance: float = 0.25) -> DataFrame:
    """``docs`` with ``severity``, the expected grade (0 to 3), and ``toxic``.

    A document is toxic if a grade above 0 has a chance of ``least_chance`` or more: most texts are
    clean, so an even chance would miss toxic ones that hold few known words.  A NULL text is clean.
    Existing columns with these names are replaced.
    """
    @F.arrow_udf("struct<severity: double, toxic: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        above = model.above(np.array([model.score(t.as_py()) for t in texts], float))
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= least_chance)],
                                          ["severity", "toxic"])

    kept = [c for c in docs.columns if c not in ("severity", "toxic")]
    judged = docs.select(*kept, judge(text_column).alias("_judged"))
    return judged.select(*kept, "_judged.severity", "_judged.toxic")
