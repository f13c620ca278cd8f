"""URL filters: pattern rules behind an index of their rarest literal token.

A rule can only match a URL that holds all of its literal tokens, so it is filed under the one
that is rarest in the pages at hand. A URL's own tokens fetch the few rules that may match, and
only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.tables import read_table

ALLOW, BLOCK = "allow", "block"
TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host + path; ``tokens`` are whole tokens of every match."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    listed: bool = True


def site_rule(verdict: str, site: str) -> Rule:
    """A host with all its subdomains, and the start of a path: ``example.org/es/``."""
    host, slash, path = site.partition("/")
    whole = TOKEN.findall(host) + TOKEN.findall(re.sub(r"[a-z0-9]+$", "", path.lower()))
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host + slash + path)}", tuple(whole))


def word_rule(verdict: str, word: str) -> Rule:
    """A word (or words joined by ``-``) anywhere in the host."""
    return Rule(word, verdict, rf"^(?:[^/]*[^a-z0-9/])?{re.escape(word)}(?![a-z0-9])",
                tuple(TOKEN.findall(word)), listed=False)


#: Sites to judge by name, host and start of path.
SITE_RULES = (
    site_rule(ALLOW, "org/"),
    site_rule(BLOCK, "example.org/es/"),
    site_rule(BLOCK, "example.org/en/1"),
    site_rule(ALLOW, "com/fr/"),
    site_rule(BLOCK, "com/de/"),
)
#: Words in a host that mark gambling, adult, spam and advertising sites.
WORD_RULES = tuple(word_rule(BLOCK, w) for w in ("ads", "adult", "bets", "casino", "poker", "porn", "spam", "xxx"))


def url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty for NULL and for text without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(rest, r"(?s)/.*$", 0))


def token_counts(pages: DataFrame, rules: Iterable[Rule]) -> dict[str, int]:
    """How many URLs hold each literal token of the rules (at most one entry for each such token)."""
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit("([a-z0-9]+)"), 1))
    found = pages.select(F.explode(F.array_intersect(tokens, F.array(*map(F.lit, wanted)))).alias("t"))
    return {r["t"]: r["count"] for r in found.groupBy("t").count().collect()} if wanted else {}


def judge_urls(pages: DataFrame, rules: Iterable[Rule], counts: Mapping[str, int],
               default: str = ALLOW) -> DataFrame:
    """Add ``rule`` and ``verdict`` to rows with ``host`` and ``path``.

    The longest matching site rule decides. If there is none, ``rule`` is NULL and the other
    rules decide (any block wins), else ``default``. Rules without a literal token run on every URL.
    """
    index: dict[str, list[Rule]] = defaultdict(list)
    for r in rules:
        index[min(r.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(r)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ready = {t: [(r, re.compile(r.pattern)) for r in found] for t, found in index.items()}

        def one(url: str) -> tuple[str | None, str]:
            near = (x for t in {"", *TOKEN.findall(url.lower())} for x in ready.get(t, ()))
            hits = [r for r, pattern in near if pattern.search(url)]
            if listed := [r for r in hits if r.listed]:
                best = max(listed, key=lambda r: (len(r.name), r.name))
                return best.name, best.verdict
            verdicts = {r.verdict for r in hits}
            return None, BLOCK if BLOCK in verdicts else ALLOW if verdicts else default

        for urls in batches:
            yield pd.DataFrame([one(u) for u in urls], columns=["rule", "verdict"])

    return pages.withColumn("__judged", judge(F.concat("host", "path"))).select(
        *pages.columns, "__judged.rule", "__judged.verdict")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = url_parts(read_table(spark, sf_dir, "pages").select("page_id", "url")).drop("url")
    rules = (*SITE_RULES, *WORD_RULES)
    return judge_urls(pages, rules, token_counts(pages, rules))
