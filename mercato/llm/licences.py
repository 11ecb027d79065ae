"""Recognise licence texts by the digest of their canonical form.

A licence is copied with other line breaks, quotes, spellings and copyright holders, but with
the same words.  Texts are therefore brought to a canonical form, and entire texts are looked
up by its digest in the digests of known licences.  The same lookup on each line of a document
finds the one-line notices by which it refers to a licence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that do not change what a licence says.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed",
    "sublicence": "sublicense", "organisation": "organization", "authorised": "authorized",
    "favour": "favor", "programme": "program", "merchantibility": "merchantability",
    "noninfringment": "noninfringement",
}
# Words that go on with a sentence of the licence itself, where a copyright statement has a year or name.
_SENTENCE = (r"(?!\W+(?:notices?|holders?|owners?|laws?|licen[cs]es?|"
             r"also|and|are|disclaimer|doctrines|if|in|interest|is|like|line|on|or|ownership|patent|"
             r"permission|representations|statement|statements|the\W+(?:software|library|program)|"
             r"those|to|treaty|under|you)\b)")
_COPYRIGHT_LINE = (rf"(?im)^[^\p{{L}}\p{{N}}\n]*(?:copyright\b|\(c\)|©){_SENTENCE}.*$|"
                   r"^[^\p{L}\p{N}\n]*all rights reserved\W*$")


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, without copyright lines and punctuation."""
    return canonical_line(F.regexp_replace(text, _COPYRIGHT_LINE, " "))


def canonical_line(text: Column) -> Column:
    """Lower-case words with single spaces; a notice may itself be about copyright."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    variant = r"\b(?:" + "|".join(SPELLINGS) + r")\b"
    respelled = words
    for old, new in SPELLINGS.items():
        respelled = F.regexp_replace(respelled, rf"\b{old}\b", new)
    return F.when(words.rlike(variant), respelled).otherwise(words)


def known_digests(spark: SparkSession, licences: list[tuple[str, str]],
                  form: Callable[[Column], Column] = canonical) -> DataFrame:
    """Columns digest and licence of (name, text) pairs; the table is as small as the list."""
    given = F.explode(F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text"))
                                for name, text in licences])).alias("given")
    return (spark.range(1).select(given).select("given.*")
            .groupBy(F.sha2(form(F.col("text")), 256).alias("digest"))
            .agg(F.min("licence").alias("licence")))


def scan_licences(docs: DataFrame, licences: list[tuple[str, str]],
                  notices: list[tuple[str, str]], id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, digest, licence and notices.

    ``licence`` names the known licence that the entire text is, else NULL.  ``notices`` names
    in order the licences that lines of the text refer to, each once.  ``digest`` belongs to
    the canonical text; NULL counts as an empty text, which is no licence.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Both lists are arguments, so their digests are few.
    whole = F.broadcast(known_digests(spark, licences))
    by_line = F.create_map(*[F.lit(value) for row in known_digests(spark, notices, canonical_line).collect()
                             for value in (row["digest"], row["licence"])])

    named = F.transform(F.split(text, "\n"),
                        lambda line: F.try_element_at(by_line, F.sha2(canonical_line(line), 256)))
    marked = docs.select(F.col(id_column).alias("doc_id"), F.sha2(canonical(text), 256).alias("digest"),
                         F.array_sort(F.array_distinct(F.array_compact(named))).alias("notices"))
    return marked.join(whole, "digest", "left").select("doc_id", "digest", "licence", "notices")
