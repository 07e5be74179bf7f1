"""Allow and block rules for URLs.

A rule is a pattern over the URL's host and path.  Most lists have far more rules than any URL could meet, so each rule
is filed under one literal word of its pattern, the one that is rarest in the URLs at hand.  A URL's own words fetch the
rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.sources.tables import table_path

WORD = re.compile(r"[a-z0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWERED = str.maketrans(UPPER, LOWER)


class Rule(NamedTuple):
    """``pattern`` is either a place or a text to find.

    A place, such as ``example.org/shop/``, is a host in lower case and the start of a path: it fits URLs of the host and
    its subdomains.  A text starts with ``*`` and is found anywhere in host and path, in any case; in it, ``*`` stands for
    any characters and ``^`` for an edge between words, such as a dot, a hyphen, a slash or the end.
    """

    pattern: str
    verdict: str

    def is_place(self) -> bool:
        return not self.pattern.startswith("*")

    def regex(self) -> re.Pattern:
        if self.is_place():
            name, slash, start = map(re.escape, self.pattern.partition("/"))
            return re.compile(rf"(?:[^/]*\.)?{name}(?=/|\Z){slash}{start}")
        signs = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}
        return re.compile("".join(signs.get(c, re.escape(c)) for c in self.pattern), re.DOTALL | re.IGNORECASE | re.ASCII)

    def words(self) -> list[str]:
        """The words that every URL which fits must have, whole."""
        text = self.pattern.translate(LOWERED)
        if self.is_place():
            text = f".{text}" if "/" in text else f".{text}/"
        edges = lambda m: (text[m.start() - 1], text[m.end() : m.end() + 1] or "*")
        return [m[0] for m in WORD.finditer(text) if "*" not in edges(m)]


#: Places named by hand.
PLACES = [
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
]
#: Words in hosts and paths that mark gambling, adult, pharmacy, advertising and link-farm sites.
TEXTS = [
    Rule("*^casino^*", "block"),
    Rule("*^bets^*", "block"),
    Rule("*^poker^*", "block"),
    Rule("*^adult^*", "block"),
    Rule("*^porn^*", "block"),
    Rule("*^xxx^*", "block"),
    Rule("*^pills^*", "block"),
    Rule("*^viagra^*", "block"),
    Rule("*^ads^*", "block"),
    Rule("*^adserver^*", "block"),
    Rule("*^spam^*", "block"),
]


def host(url: Column) -> Column:
    """What is between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleIndex:
    """Rules in the order in which they decide, each under its rarest word; those without one under an empty word.

    A place decides before a text, a longer pattern before a shorter one, and then the list's order."""

    def __init__(self, rules: list[Rule], counts: dict[str, int]):
        self.rules = sorted(rules, key=lambda r: (not r.is_place(), -len(r.pattern)))
        self.filed: dict[str, list[tuple[int, re.Pattern]]] = {}
        for i, rule in enumerate(self.rules):
            word = min(rule.words(), key=lambda w: counts.get(w, 0), default="")
            self.filed.setdefault(word, []).append((i, rule.regex()))

    def decide(self, place: str) -> Rule | None:
        """The first rule that fits a host with its path."""
        best = len(self.rules)
        for word in {"", *WORD.findall(place.translate(LOWERED))} & self.filed.keys():
            best = min(best, next((i for i, regex in self.filed[word] if i > best or regex.match(place)), best))
        return self.rules[best] if best < len(self.rules) else None


def word_counts(places: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """How often each word of a rule occurs in the column ``place``, over all rows."""
    wanted = sorted({w for rule in rules for w in rule.words()})
    if not wanted:
        return {}
    words = places.select(F.explode(F.split(F.lower("place"), "[^a-z0-9]+")).alias("word"))
    # No larger than the list of rules, so each task can hold it, and only sums of common words move.
    known = F.broadcast(places.sparkSession.createDataFrame([(w,) for w in wanted], "word string"))
    return {r["word"]: r["count"] for r in words.join(known, "word").groupBy("word").count().collect()}


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """All columns of ``pages`` with ``host, path, rule, verdict``, which replace columns of those names.

    The rule that decides is a place if one fits, and else a text; of several, the longest; of those, the first in the
    list.  Without any, ``rule`` is NULL and ``verdict`` is ``otherwise``.  A URL that is NULL or has no ``://`` has an empty host
    and path.
    """
    source = F.col(f"`{url}`")
    place = F.concat(host(source), path(source))
    index = RuleIndex(rules, word_counts(pages.select(place.alias("place")), rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(places: pd.Series) -> pd.DataFrame:
        found = [index.decide(p) or (None, otherwise) for p in places]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(F.struct(*kept).alias("row"), host(source).alias("host"), path(source).alias("path"), decide(place).alias("by"))
    return judged.select("row.*", "host", "path", "by.rule", "by.verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages; ``rule`` names only places, not the texts that decide elsewhere."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")
    place = F.when(~F.col("rule").startswith("*"), F.col("rule"))
    judged = judge_urls(pages, [*PLACES, *TEXTS])
    return judged.select("page_id", "host", "path", place.alias("rule"), "verdict")
