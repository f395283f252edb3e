"""Benchmark decontamination with a positional inverted index.

The corpus is read into postings ``(term, document, position)`` of the terms that test phrases are
looked up by. A phrase is found by shifting the postings of its rarest terms back to the phrase's
start and intersecting them; the places left are confirmed word by word. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.storage import documents, stored
from faresight.operators.relational import bounded_broadcast
from faresight.sources.tables import read_table

#: Words are runs of ASCII letters and digits and of anything outside ASCII; this is what parts them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: Largest number of test terms or windows sent to every executor; more are joined by shuffling.
BROADCAST_ROWS = 1_000_000
_NO_ID = -(2**63)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased, parted by single spaces; NULL has none."""
    text = F.coalesce(text, F.lit(""))
    # ``lower`` is much faster, but only right where it has no other letters to change.
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.trim(F.regexp_replace(lower, BETWEEN_WORDS, " "))


def words(text: Column) -> Column:
    """The words of a text as a list."""
    return F.array_remove(F.split(plain_words(text), " "), "")


def word_texts(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``text`` reduced to its words, and ``n_words``; stored, as every search step reads it."""
    plain = docs.select("doc_id", plain_words(F.col("text")).alias("text"))
    spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "), F.lit("")))
    count = F.when(F.col("text") == "", 0).otherwise(spaces + 1).cast("long")
    return stored(plain.withColumn("n_words", count), "phrases")


def phrase_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(item_id, phrase)``: every run of ``size`` words of an item, or all words of a shorter one."""
    listed = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return listed.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("phrase"))


def postings(texts: DataFrame, terms: DataFrame, context: int = 0) -> DataFrame:
    """The inverted index ``(term, doc_id, position)`` of :func:`word_texts` for ``terms(term)``.

    With ``context``, postings of the terms marked ``rare`` also hold the words up to that many
    places before and after.
    """
    listed = texts.select("doc_id", F.split("text", " ").alias("w"))
    # The outer form keeps Spark from splitting each text a second time to filter empty lists.
    every = listed.select("doc_id", "w", F.posexplode_outer("w").alias("position", "term"))
    found = every.join(bounded_broadcast(terms, BROADCAST_ROWS), "term")
    if not context:
        return found.select("term", "doc_id", "position")
    first = F.greatest(F.col("position") - context, F.lit(0))
    around = F.when(F.col("rare"), F.slice("w", first + 1, F.col("position") - first + context + 1))
    return found.select("term", "doc_id", "position", around.alias("around"))


def phrase_matches(docs: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Where the word lists ``phrases(phrase)`` occur in ``docs(doc_id, text)``: ``(phrase, doc_id, start, exact)``.

    ``start`` counts words from 0; every exact occurrence is returned once, overlapping ones too.
    With ``slack``, places are added (``exact`` false) where the phrase's two rarest terms stand up
    to that many words nearer or farther apart than in the phrase; they start where the rarest term
    puts the phrase. A phrase of one distinct term
    has exact matches only. Rarity is a term's count over all documents.
    """
    return _matches(word_texts(docs), phrases, slack)


def _matches(texts: DataFrame, phrases: DataFrame, slack: int) -> DataFrame:
    phrases = stored(phrases.distinct().withColumn("phrase_id", F.xxhash64("phrase")), "phrases")
    places = phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    counts = stored(postings(texts, places.select("term").distinct()).groupBy("term").count(), "phrases")
    longest = phrases.agg(F.max(F.size("phrase"))).first()[0] or 1
    # The rarest terms of each phrase, at their first place in it; an absent term rules it out.
    by = F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "term")))
    ranked = (
        places.groupBy("phrase_id", "term")
        .agg(F.min("offset").alias("offset"))
        .join(counts, "term", "left")
        .groupBy("phrase_id")
        .agg(by.alias("by"))
        .where(F.col("by")[0]["n"] > 0)
        .select("phrase_id", F.col("by")[0].alias("rare"), F.get("by", F.lit(1)).alias("next"))
    )
    ranked = stored(ranked.join(phrases, "phrase_id"), "phrases")
    terms = ranked.select("rare.term", F.lit(True).alias("rare")).union(
        ranked.where("next IS NOT NULL").select("next.term", F.lit(False))
    )
    terms = stored(terms.groupBy("term").agg(F.max("rare").alias("rare")), "phrases")
    index = stored(postings(texts, terms, longest), "phrases")

    def starts(which: str, *columns: Column) -> DataFrame:
        """The index's postings of each phrase's term, shifted back to where the phrase would start."""
        of = ranked.where(F.col(which).isNotNull()).select(
            "phrase_id", "phrase", F.col(which)["term"].alias("term"), F.col(which)["offset"].alias("offset"), F.col("next").isNull().alias("lone")
        )
        return index.join(bounded_broadcast(of, BROADCAST_ROWS), "term").select(
            "phrase_id", "doc_id", (F.col("position") - F.col("offset")).alias("start"), *columns
        )

    # ``around`` starts at the larger of 0 and ``longest`` words before the position.
    begin = F.col("position") - F.col("offset")
    head = F.greatest(begin - F.greatest(F.col("position") - longest, F.lit(0)), F.lit(0))
    same = (begin >= 0) & (F.slice("around", head + 1, F.size("phrase")) == F.col("phrase"))
    rare = starts("rare", same.alias("same"), F.col("lone"))
    # Starts at most ``slack`` apart meet in a block of places; one near a block's edge is in two.
    width = 4 * slack + 1
    block = F.floor(F.col("start") / width).alias("block")
    near = starts("next").withColumnRenamed("start", "other")
    reach = F.array_distinct(F.array(*(F.floor((F.col("other") + d) / width) for d in (-slack, slack))))
    near = near.select("phrase_id", "doc_id", "other", F.explode(reach).alias("block"))
    met = (
        rare.where("NOT lone")
        .select("*", block)
        .join(near, ["phrase_id", "doc_id", "block"])
        .where(F.abs(F.col("start") - F.col("other")) <= slack)
        .select("phrase_id", "doc_id", "start", (F.col("same") & (F.col("start") == F.col("other"))).alias("exact"), "lone")
    )
    met = met.union(rare.where("lone").select("phrase_id", "doc_id", "start", F.col("same").alias("exact"), "lone"))
    met = met.groupBy("phrase_id", "doc_id", "start").agg(F.max("exact").alias("exact"), F.first("lone").alias("lone"))
    found = met.where("exact" if not slack else "exact OR NOT lone").join(bounded_broadcast(phrases, BROADCAST_ROWS), "phrase_id")
    return found.select("phrase", "doc_id", "start", "exact")


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, slack: int = 2) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: the words and ``items(item_id, text)`` that benchmarks share with it.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of ``size`` consecutive
    item words), ``items`` (ids of the items found, as sorted text), ``contaminated`` and ``n_near``
    (items of which only the rarest terms occur at about the right distance). An item of fewer
    words is looked for as a whole.

    NULL and empty texts have no words and items without words are never found. Rows that share a
    ``doc_id`` share their matches, and a row without ``doc_id`` is matched like the others.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    texts = word_texts(keyed)
    windows = stored(phrase_windows(items, size).distinct(), "phrases")
    found = stored(_matches(texts, windows.select("phrase"), slack), "phrases")
    # Union of the word ranges of a document, taken in order of their starts.
    spans = F.array_sort(F.collect_set(F.when(F.col("exact"), F.struct("start", (F.col("start") + F.size("phrase")).alias("stop")))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, x: F.struct(
            (done["n"] + F.greatest(x["stop"] - F.greatest(x["start"], done["end"]), F.lit(0))).alias("n"),
            F.greatest(done["end"], x["stop"]).alias("end"),
        ),
        lambda done: done["n"],
    )
    hits = found.groupBy("doc_id").agg(covered.alias("n_hit"))
    per_item = (
        found.groupBy("doc_id", "phrase")
        .agg(F.max("exact").alias("exact"))
        .join(bounded_broadcast(windows, BROADCAST_ROWS), "phrase")
        .groupBy("doc_id", "item_id")
        .agg(F.max("exact").alias("exact"))
    )
    named = F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id").cast("string"))))
    per_doc = per_item.groupBy("doc_id").agg(named.alias("items"), F.count_if(~F.col("exact")).alias("n_near"))
    return (
        texts.select("doc_id", "n_words")
        .join(hits.join(per_doc, "doc_id"), "doc_id", "left")
        .select(
            F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
            "n_words",
            F.coalesce(F.col("n_hit").cast("long"), F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats ten-word runs of the benchmark items."""
    found = contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )
