"""Find licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, spelling and the name of the
copyright holder. A canonical form drops all of that; its digest is joined with the digests of known
licences, so the cost does not depend on how many licences are known or how long they are.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.licence_texts import LICENCES, SPELLINGS
from faresight.llm.storage import documents, stored
from faresight.operators.relational import bounded_broadcast

#: A line that states who holds the copyright: it has a year (or room for one) or a sign, unlike a line of the licence
#: that happens to begin with the word.
COPYRIGHT_LINE = r"(?im)^\W*(copyright\b(?=.*(\d{4}|yyyy|\(c\)|©))|\(c\)|©).*$|\ball rights reserved\b"
#: Where licences name the holder again, in canonical text.
HOLDER = r"(neither the name of|provided by|in no event shall) .{1,200}? (nor the names of|as is|be liable)"

#: Every known text holds one of these; texts without them are not compared further.
MARKS = ("licen", "permission", "redistribution")
#: Punctuation outside ASCII, read as blanks.
_MARKS_BEYOND_ASCII = "“”„‘’‚«»–—…•·©®™\u00a0"


def may_match(text: Column) -> Column:
    """Whether a text holds one of :data:`MARKS`, in any case."""
    lower = F.lower(text)
    return reduce(or_, (F.contains(lower, F.lit(mark)) for mark in MARKS))


def canonical_digest(text: Column) -> Column:
    """SHA-256 of a text's canonical form; NULL if nothing but copyright lines and marks is left."""
    kept = F.when(text.rlike(COPYRIGHT_LINE), F.regexp_replace(text, COPYRIGHT_LINE, " ")).otherwise(text)
    lower = F.translate(F.lower(kept), _MARKS_BEYOND_ASCII, " " * len(_MARKS_BEYOND_ASCII))
    plain = F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    for written, compared in SPELLINGS:
        plain = F.replace(plain, F.lit(written), F.lit(compared))
    plain = F.regexp_replace(plain, HOLDER, "$1 $2")
    return F.when(plain != "", F.sha2(plain, 256))


def known_digests(spark: SparkSession, licences: list[tuple[str, str]] = LICENCES) -> DataFrame:
    """``(digest, licence)`` of known texts, each of which must hold one of :data:`MARKS`."""
    if strange := [name for name, text in licences if not any(m in text.lower() for m in MARKS)]:
        raise ValueError(f"texts without any of {MARKS}: {strange}")
    texts = spark.createDataFrame(licences, "licence string, text string")
    return texts.select(canonical_digest(F.col("text")).alias("digest"), "licence").distinct()


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: the licence it is, and those it states.

    ``licence`` names the licence whose entire text the document is (NULL: none), ``stated`` lists
    in order the licences whose entire text is one of its lines. NULL and empty texts have none.
    Rows that share a ``doc_id`` share what they state; a row without ``doc_id`` states nothing.
    """
    known = bounded_broadcast(known)
    likely = docs.select("doc_id", "text").where(may_match(F.col("text")))
    lines = likely.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    stated = (
        lines.where(may_match(F.col("line")))
        .select("doc_id", canonical_digest(F.col("line")).alias("digest"))
        .join(known, "digest")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("licence")).alias("stated"))
    )
    digest = F.when(may_match(F.col("text")), canonical_digest(F.col("text")))
    whole = docs.select("doc_id", digest.alias("digest")).join(known, "digest", "left")
    return whole.join(stored(stated, "licences"), "doc_id", "left").select(
        "doc_id", "licence", F.coalesce("stated", F.array().cast("array<string>")).alias("stated")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that every document is or states."""
    return find_licences(documents(spark, data_dir), known_digests(spark))
