"""Periodic runs, collocations and URL rules against plain readings."""

import hashlib
import random

import numpy as np
import pytest

from faresight.llm.collocations import TABLE_BITS, _partial_counts, collocations, document_collocations
from faresight.llm.periodic_runs import find_runs, periodic_runs, run_report
from faresight.llm.text_arrays import mix
from faresight.llm.url_filters import (
    PATTERN_RULES,
    SITE_RULES,
    PatternRule,
    RuleIndex,
    SiteRule,
    judged_pages,
    rule_words,
    with_url_verdict,
)
from tests.llm import reference


def _fibonacci(n):
    a, b = [1], [1, 2]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def _sequences(seed):
    r = random.Random(seed)
    yield []
    yield _fibonacci(377)
    yield [bin(k).count("1") % 2 for k in range(512)]
    yield [1] * 300
    for _ in range(12):
        yield [r.randrange(2) for _ in range(r.randrange(300))]
        unit = [r.randrange(3) for _ in range(r.randrange(1, 90))]
        yield [7, 8, 9] + (unit * 9)[: r.randrange(1, 9 * len(unit) + 1)] + [9, 8]
        # Short runs inside longer ones, with their ends as the only landmarks.
        yield [1, 2] * r.randrange(60) + [1] + [1, 2] * r.randrange(60) + [2] * r.randrange(2) + [1, 2] * r.randrange(50)
        yield ([1] * r.randrange(1, 40) + [2] * r.randrange(1, 3)) * r.randrange(2, 9)


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_brute_force(seed):
    texts = list(_sequences(seed))
    words = mix(np.array([w for t in texts for w in t], np.uint64) + np.uint64(5))
    found = find_runs(words, np.cumsum([0, *map(len, texts)]))
    assert [tuple(map(int, r)) for r in found] == [(i, *r) for i, t in enumerate(texts) for r in reference.runs(t)]


def test_runs_and_digests_of_texts(spark):
    # Invented texts.
    texts = [None, "", " \n", "one two three", "la\tla  la " * 9 + "end", "intro " + "a b c d e f g " * 5, "x " * 11, "x " * 12]
    docs = spark.createDataFrame([*enumerate(texts), (4, texts[4]), (None, "x " * 12)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert found[4].collapsed == "la end" and found[5].collapsed == "intro a b c d e f g"
    assert [tuple(r) for r in found[5].runs] == [(1, 35, 7)]
    assert found[6].runs == [] and found[7].runs == found[None].runs != []
    report = run_report(docs).collect()
    assert len(report) == docs.count()
    for row in report:
        words = ((texts[row.doc_id] if row.doc_id is not None else texts[7]) or "").split()
        runs = reference.runs(words)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert (row.n_runs, row.runs_sha256) == (len(runs), reference.sha256(lines))
        assert row.collapsed_sha256 == hashlib.sha256(found[row.doc_id].collapsed.encode()).hexdigest()
        assert (row.start, row.length, row.period) == (runs[0] if runs else (None,) * 3)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_collocations_equal_brute_force(spark):
    r = random.Random(4)
    words = ["New", "york", "the", "of", "en", "de", "a\x1cb", "é"]
    rows = [(r.choice(["en", "de", None]), "".join(r.choice(words) + r.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(r.randrange(80)))) for _ in range(300)]
    rows += [("en", "never gonna give you up"), ("en", None), (None, ""), ("fr", None)] * 30
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n long").repartition(7)
    for support, top in ((25, 40), (3, 2000)):
        assert sorted(map(tuple, collocations(docs, support, top).collect())) == reference.collocations(rows, support, top)
    assert collocations(docs.limit(0)).count() == 0


def test_partial_phrase_counts_do_not_grow_with_the_parts_of_the_corpus(spark):
    texts = spark.createDataFrame([("en", "one two three")] * 400, "lang string, text string").repartition(100)
    every = spark.sparkContext.broadcast(np.full(1 << (TABLE_BITS - 6), ~np.uint64(0)))
    rows = _partial_counts(texts, every).collect()
    assert len(rows) <= 7 * spark.sparkContext.defaultParallelism  # six phrases and the number of words
    assert sum(r.n for r in rows if r.phrase == "two three") == 400


def test_collocations_of_the_corpus(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, document_collocations(spark, sf001).collect())) == reference.collocations(rows, 100, 2000)


def test_site_rules(spark, odd):
    rules = [(r.host, r.path, r.verdict) for r in SITE_RULES]
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()}
    found = judged_pages(spark, odd).collect()
    assert len(found) == len(urls)
    for row in found:
        host, path, rule = reference.site_verdict(urls[row.page_id], rules)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule[0] + rule[1])
        assert rule is None or row.verdict == rule[2]


def test_odd_urls(spark):
    # Invented addresses.
    urls = [
        None, "", "no address", "http://ORG", "http://a.Org/", "http://xorg/", "ftp://example.org/en/17", "http://example.org/en/2",
        "http://example.org?x=/es/", "http://ads.example.net/x", "http://heads.example.net/x", "http://a.net/Play-CASINO.html#x",
        "a://b\n.com/de/", "http://e.com/de/casino", "x://y://z.org/",
    ]
    table = spark.createDataFrame([(u, "kept") for u in urls], "url string, judged string")
    found = [r.judged for r in with_url_verdict(table, [*SITE_RULES, *PATTERN_RULES]).collect()]
    rules = [(r.host, r.path, r.verdict) for r in SITE_RULES]
    assert [(r.host, r.path, r.rule) for r in found] == [
        (h, p, rule and rule[0] + rule[1]) for h, p, rule in (reference.site_verdict(u, rules) for u in urls)
    ]
    assert [r.pattern for r in found if r.pattern] == ["^ads^"]
    assert with_url_verdict(table.limit(0), SITE_RULES).count() == 0
    assert [r.judged.verdict for r in with_url_verdict(table, []).collect()] == ["allow"] * len(urls)


def test_rules_are_filed_under_their_rarest_word():
    assert rule_words(SiteRule("example.org", "/en/1", "block")) == {"example", "org", "en"}
    assert rule_words(PatternRule("^free*bets^x")) == set()
    assert rule_words(PatternRule("^free^*^bets^")) == {"free", "bets"}
    rules = [SiteRule("example.org", "/en/", "block"), PatternRule("ree-be"), PatternRule("^free^*^bets^")]
    index = RuleIndex(rules, {"example": 9, "org": 99, "en": 5, "free": 2, "bets": 1})
    assert {word: len(found) for word, found in index.by_word.items()} == {"en": 1, "": 1, "bets": 1}
    assert index.judge("http://free-bet.net")[2].name == "ree-be"
    assert index.judge("http://free.x/to/bets")[2].name == "^free^*^bets^"
