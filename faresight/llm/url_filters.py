"""Judge URLs by many pattern rules without trying each rule on each URL.

Every rule is filed under one word that a URL must hold to fit it, the word that is rarest among the
URLs to be judged. The words of a URL fetch the few rules that could fit, and only those run as
regular expressions. Rules without such a word are tried on every URL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """A host with all its subdomains, and how a path there must begin. Hosts are lower-case."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def parts(self) -> list[str]:
        """Fixed text between wildcards; NUL stands for a place where no word goes on."""
        return ["\0" + self.name + ("" if self.path else "\0")]

    def regex(self) -> str:
        return rf"(?:[^/]*\.)?{re.escape(self.name)}" + ("" if self.path else r"(?=/|\Z)")


@dataclass(frozen=True)
class PatternRule:
    """Text found anywhere in host and path: ``*`` is any text, ``^`` a place between words."""

    name: str
    verdict: str = BLOCK

    def parts(self) -> list[str]:
        return self.name.replace("^", "\0").split("*")

    def regex(self) -> str:
        signs = {"*": ".*", "^": r"(?:(?<![0-9A-Za-z])|(?![0-9A-Za-z]))"}
        return ".*?" + "".join(signs.get(c) or re.escape(c) for c in self.name)


Rule = SiteRule | PatternRule

#: Sites judged by hand. The longest rule that fits decides.
SITE_RULES = [
    SiteRule("org", "/", ALLOW),
    SiteRule("example.org", "/es/", BLOCK),
    SiteRule("example.org", "/en/1", BLOCK),
    SiteRule("com", "/fr/", ALLOW),
    SiteRule("com", "/de/", BLOCK),
]
#: Words in host names and paths of pages that are no use as training text.
PATTERN_RULES = [
    PatternRule(f"^{word}^")
    for word in [
        "ads", "adult", "bet", "bets", "betting", "casino", "coupon", "escort", "login", "pharmacy", "pills",
        "poker", "porn", "signup", "slots", "spam", "torrent", "viagra", "warez", "xxx",
    ]
]

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
_WORD = re.compile("[0-9a-z]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def rule_words(rule: Rule) -> set[str]:
    """Words that every URL fitting ``rule`` holds as whole words, lower-cased."""
    found = set()
    for part in rule.parts():
        part = part.translate(_LOWER)
        found |= {m[0] for m in _WORD.finditer(part) if m.start() > 0 and m.end() < len(part)}
    return found


class RuleIndex:
    """Rules by their rarest word; ``counts`` gives how many URLs hold a word."""

    def __init__(self, rules: Iterable[Rule], counts: dict[str, int]) -> None:
        self.by_word: dict[str, list[tuple[tuple, Rule, re.Pattern]]] = defaultdict(list)
        for rule in rules:
            words = rule_words(rule)
            key = min(words, key=lambda w: (counts.get(w, 0), w)) if words else ""
            rank = (isinstance(rule, SiteRule), len(rule.name), rule.name)
            self.by_word[key].append((rank, rule, re.compile(rule.regex(), re.DOTALL)))

    def judge(self, url: str | None) -> tuple[str, str, Rule | None]:
        """Host, path and the deciding rule of a URL: site rules first, then the longest."""
        address = _ADDRESS.search(url or "")
        host, path = (address[1].translate(_LOWER), address[2]) if address else ("", "")
        text, best = host + path, None
        for word in {"", *_WORD.findall(text.translate(_LOWER))}:
            for rank, rule, pattern in self.by_word.get(word, ()):
                if (best is None or rank > best[0]) and pattern.match(text):
                    best = rank, rule
        return host, path, best and best[1]


def word_counts(urls: DataFrame, column: str, words: set[str]) -> dict[str, int]:
    """In how many rows of ``urls`` each of the given words occurs."""
    known = urls.sparkSession.createDataFrame([(w,) for w in sorted(words)], "word string")
    held = F.array_distinct(F.regexp_extract_all(F.lower(column), F.lit("([0-9a-z]+)")))
    found = urls.select(F.explode(held).alias("word")).join(F.broadcast(known), "word")  # one row a rule word
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def with_url_verdict(urls: DataFrame, rules: list[Rule], url: str = "url", column: str = "judged") -> DataFrame:
    """``urls`` with a new column ``struct<host, path, rule, verdict, pattern>``.

    ``host`` is lower-cased and, like ``path``, empty for a NULL URL or one without ``://``. ``rule``
    names the site rule that decided and ``pattern`` the pattern rule; where none fits, both are NULL
    and the verdict is ``allow``. Each row is judged by itself, repeated rows alike; an existing
    column of that name is replaced. The rules go to every task and must fit in memory there.
    """
    words = set().union(*map(rule_words, rules))
    index = RuleIndex(rules, word_counts(urls, url, words) if words else {})

    @F.arrow_udf("host string, path string, rule string, verdict string, pattern string")
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            host, path, rule = index.judge(text)
            site = rule.name if isinstance(rule, SiteRule) else None
            pattern = rule.name if isinstance(rule, PatternRule) else None
            rows.append((host, path, site, rule.verdict if rule else ALLOW, pattern))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "path", "rule", "verdict", "pattern"])

    return urls.withColumn(column, judge(F.col(url)))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page of the ``pages`` table, judged by its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return with_url_verdict(pages, [*SITE_RULES, *PATTERN_RULES]).select("page_id", "judged.*")
