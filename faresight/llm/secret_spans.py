"""Secrets in text: fixed patterns, and strings that pass a battery of randomness tests.

Keys and tokens are drawn at random from an encoding's alphabet, while identifiers, numbers and
words are not. Every long unbroken string is tested for a uniform alphabet
(chi-squared), for the number of runs above and below the middle of the alphabet, and for
correlation between neighbours. Strings that fail are ordinary. Those that pass are weighed against
ordinary writing: how much likelier is the string as a random one than as words and names? Long
strings give more evidence than short ones. How much is needed is set per length so that, of the
strings reported, at most a chosen share is ordinary. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.llm.storage import documents, stored

#: Kind, pattern, group whose length counts, least length. Kinds are listed in this order.
PATTERNS = [
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
RANDOM = "random"
#: Shorter strings give the tests too little to tell chance from habit.
LEAST_RANDOM = 16
CANDIDATE = r"[A-Za-z0-9+/_=-]{%d,}"
#: Inferred encodings: pattern of the whole string and its alphabet in order.
ENCODINGS = [
    (r"^[0-9]+$", "0123456789"),
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    (r"^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: At most this share of the reported random strings is ordinary.
FALSE_SHARE = 0.05
#: A random string fails the tests with about this probability.
MISSED = 0.001
#: How often each letter occurs in a thousand letters of English text.
LETTERS = {
    "a": 82, "b": 15, "c": 28, "d": 43, "e": 127, "f": 22, "g": 20, "h": 61, "i": 70, "j": 2, "k": 8, "l": 40, "m": 24,
    "n": 67, "o": 75, "p": 19, "q": 1, "r": 60, "s": 63, "t": 91, "u": 28, "v": 10, "w": 24, "x": 2, "y": 20, "z": 1,
}
#: In ordinary names, a character is of another kind (small, capital, digit, sign) than the last one this often.
CHANGES = 0.2
LOG_2, LOG_3 = log(2), log(3)


def pattern_spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """``array<struct<start, stop, value>>`` of a pattern's leftmost non-overlapping matches.

    Positions are code points, ``stop`` exclusive. Matches whose ``group`` is shorter than
    ``least`` are dropped after matching. The pattern must not match the empty string.
    """
    parts = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kept = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.arrays_zip(parts.alias("gap"), whole.alias("value"), kept.alias("part"))
    none = F.array().cast("array<struct<start:int,stop:int,value:string,part:string>>")
    placed = F.aggregate(
        F.filter(found, lambda m: m["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("at"),
            F.concat(
                done["spans"],
                F.array(
                    F.struct(
                        (done["at"] + F.length(m["gap"])).alias("start"),
                        (done["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("stop"),
                        m["value"].alias("value"),
                        m["part"].alias("part"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    long_enough = F.filter(placed, lambda m: F.length(m["part"]) >= least)
    empty = F.array().cast("array<struct<start:int,stop:int,value:string>>")
    spans = F.transform(long_enough, lambda m: F.struct(m["start"], m["stop"], m["value"]))
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _log_tail(z: Column) -> Column:
    """Natural logarithm of the normal upper tail, to within a few per cent of the probability."""
    up = F.greatest(z, F.lit(0.0))
    return -0.717 * up - 0.416 * up * up - LOG_2


def randomness_tests(strings: DataFrame) -> DataFrame:
    """Add ``n`` and ``log_p`` to ``strings(value)``: how likely such a string is if it is random.

    The encoding is the narrowest that holds all characters. ``log_p`` is the logarithm of the
    smallest p-value of the three tests, times three. Strings with fewer than two characters of an
    encoding, such as a line of equals signs, are ordinary and left out.
    """
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.col("text").rlike(pattern), F.lit(letters)).otherwise(alphabet)
    text = F.rtrim(F.translate("value", "-_", "+/"), F.lit("="))
    coded = strings.withColumn("text", text).withColumn("letters", alphabet).withColumn("text", F.rtrim("text", F.lit("=")))
    codes = F.transform(F.split("text", ""), lambda c: F.position(c, F.col("letters")).cast("double"))
    coded = coded.withColumn("codes", F.filter(codes, lambda c: c > 0)).where(F.size("codes") > 1)
    n, size = F.size("codes").cast("double"), F.length("letters").cast("double")
    zero = F.lit(0.0)

    def add(a: Column, b: Column) -> Column:
        return a + b

    def later(column: str) -> Column:
        return F.slice(column, 2, F.size(column))

    squares = F.transform(F.array_distinct("codes"), lambda c: F.pow(F.size(F.filter("codes", lambda d: d == c)), F.lit(2.0)))
    coded = coded.select(
        "*",
        n.alias("n"),
        size.alias("k"),
        F.aggregate(squares, zero, add).alias("squares"),
        (F.aggregate("codes", zero, add) / n).alias("mean"),
        F.transform("codes", lambda c: (c > size / 2).cast("double")).alias("high"),
    )
    centred = F.transform("codes", lambda c: c - F.col("mean"))
    coded = coded.withColumn("centred", centred).withColumn("up", F.aggregate("high", zero, add))
    products = F.zip_with("centred", later("centred"), lambda a, b: F.coalesce(a * b, zero))
    turns = F.zip_with("high", later("high"), lambda a, b: F.coalesce((a != b).cast("double"), zero))
    coded = coded.select(
        "*",
        F.aggregate(products, zero, add).alias("together"),
        F.aggregate(F.transform("centred", lambda c: c * c), zero, add).alias("spread"),
        (F.aggregate(turns, zero, add) + 1).alias("runs"),
    )
    n, k, up = F.col("n"), F.col("k"), F.col("up")
    uniform = (k * F.col("squares") / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    expected = 1 + 2 * up * (n - up) / n
    width = F.sqrt((expected - 1) * (expected - 2) / (n - 1))
    runs = F.when(width > 0, F.abs(F.col("runs") - expected) / width).otherwise(F.sqrt(n))
    serial = F.when(F.col("spread") > 0, F.abs(F.col("together") / F.col("spread")) * F.sqrt(n)).otherwise(F.sqrt(n))
    least = F.least(_log_tail(uniform), _log_tail(runs) + LOG_2, _log_tail(serial) + LOG_2) + LOG_3
    return coded.select(*strings.columns, "n", F.least(least, zero).alias("log_p"))


def random_evidence(value: Column) -> Column:
    """Logarithm of how much likelier a string is as a random one than as ordinary writing.

    A random string draws from the narrowest encoding that holds it. Ordinary writing uses letters as
    often as English text does and seldom changes between small letters, capitals, digits and signs.
    For an ordinary string the ratio exceeds any ``x`` with a probability of at most ``1 / x``.
    """
    text = F.rtrim(F.translate(value, "-_", "+/"), F.lit("="))
    size = F.lit(len(ENCODINGS[-1][1]))
    for pattern, letters in reversed(ENCODINGS[:-1]):
        size = F.when(text.rlike(pattern), F.lit(len(letters))).otherwise(size)
    kinds = text
    for pattern, kind in (("[a-z]", "a"), ("[A-Z]", "A"), ("[0-9]", "0"), ("[^a-zA-Z0-9]", "+")):
        kinds = F.regexp_replace(kinds, pattern, kind)
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    n, small = F.length(text), F.lower(text)
    digits = n - F.length(F.regexp_replace(text, "[0-9]", ""))
    signs = n - F.length(F.regexp_replace(text, "[+/=]", ""))
    ordinary = -digits * log(10) - signs * LOG_2
    total = sum(LETTERS.values())
    for letter, often in LETTERS.items():
        ordinary += (n - F.length(F.replace(small, F.lit(letter), F.lit("")))) * log(often / total)
    changing = (runs - 1) * log(CHANGES / 3) + (n - runs) * log(1 - CHANGES) - log(4)
    ordinary += F.when(runs > 1, changing).otherwise(0.0)
    return -n * F.log(size) - log(len(ENCODINGS)) - ordinary


def evidence_needed(tested: DataFrame, share: float = FALSE_SHARE) -> DataFrame:
    """``(stratum, needed)``: strings of that length with at least this ``evidence`` are reported.

    The Benjamini-Hochberg rule for likelihood ratios within each half octave of length: of ``m``
    strings, ``k`` are reported if each is at least ``m / (share * k)`` times likelier random than
    ordinary. It works on counts in steps of a quarter on the log scale: at most 60 strata of a few
    hundred steps. A length at which nothing is reported has no row.
    """
    step = F.least(F.floor(F.col("evidence") * 4), F.lit(400)).alias("step")
    steps = tested.groupBy("stratum", F.greatest(step, F.lit(0)).alias("step")).agg(
        F.count("*").alias("m"), F.count_if("passed").alias("count")
    )
    every = Window.partitionBy("stratum")
    above = every.orderBy(F.desc("step"))
    ranked = steps.select("stratum", "step", F.sum("count").over(above).alias("k"), F.sum("m").over(every).alias("m"))
    enough = ranked.where("k > 0").where(F.col("step") / 4 >= F.log(F.col("m") / (share * F.col("k"))))
    return enough.groupBy("stratum").agg((F.min("step") / 4).alias("needed"))


def _labelled(spans: Column, rank: int, kind: str) -> Column:
    """Spans with their kind, in fields ordered for sorting."""
    return F.transform(
        spans,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["stop"].alias("stop"), F.lit(kind).alias("kind")
        ),
    )


def secret_spans(docs: DataFrame, share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id`` and ``spans`` of secrets in every row of ``docs(doc_id, text)``.

    ``spans`` is ``array<struct<start, rank, stop, kind>>`` in order of start and kind: the matches
    of :data:`PATTERNS`, and strings of :data:`LEAST_RANDOM` or more characters that
    pass as random and overlap no such match (kind ``random``). Positions are code points. NULL and
    empty texts have no spans; every row is judged by itself, so repeated rows give repeated rows.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [
        _labelled(pattern_spans(text, pattern, group, least), rank, kind)
        for rank, (kind, pattern, group, least) in enumerate(PATTERNS)
    ]
    strings = pattern_spans(text, CANDIDATE % LEAST_RANDOM)
    found = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.array_sort(F.concat(*kinds)).alias("fixed"),
            strings.alias("strings"),
        ),
        "secrets",
    )
    free = F.filter(
        "strings",
        lambda m: ~F.exists("fixed", lambda f: (f["start"] < m["stop"]) & (m["start"] < f["stop"])),
    )
    tested = randomness_tests(found.select("row", F.explode(free).alias("m")).select("row", "m.start", "m.stop", "m.value"))
    judged = tested.select(
        "row", "start", "stop", F.floor(2 * F.log2("n")).alias("stratum"),
        (F.col("log_p") > log(MISSED)).alias("passed"), random_evidence(F.col("value")).alias("evidence"),
    )
    judged = stored(judged, "secrets")
    random = (
        judged.join(F.broadcast(evidence_needed(judged, share)), "stratum")
        .where("passed AND evidence >= needed")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(len(PATTERNS)).alias("rank"), "stop", F.lit(RANDOM).alias("kind"))).alias("random"))
    )
    joined = found.join(random, "row", "left")
    return joined.select("doc_id", F.when(F.col("random").isNull(), F.col("fixed")).otherwise(F.array_sort(F.concat("fixed", "random"))).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_spans(documents(spark, data_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
