"""URL filtering with host rules and a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import table

# One of these words in a URL rejects it.
STRICT_TERMS = ("adult", "blackjack", "casino", "escorts", "hentai", "malware", "phishing", "porn", "poker", "roulette",
                "sex", "spam", "viagra", "warez", "xxx")
# Two different words of this list reject a URL.
SOFT_TERMS = ("ads", "bet", "bets", "betting", "bonus", "cheap", "clicks", "coupon", "crack", "deals", "free", "jackpot",
              "keygen", "loan", "loans", "lottery", "nude", "pills", "popup", "prize", "slots", "torrent", "track",
              "tracker", "win", "winner")
# host and path prefix, and what a match means; the longest match decides.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block"))

VERDICT = "host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>"


@dataclass
class UrlFilter:
    """Judges URLs. soft_limit: so many different soft terms reject a URL."""

    rules: Sequence[tuple[str, str]] = RULES
    strict: Sequence[str] = STRICT_TERMS
    soft: Sequence[str] = SOFT_TERMS
    soft_limit: int = 2
    by_host: dict = field(init=False, repr=False)

    def __post_init__(self):
        self.by_host = {}
        for rule, action in self.rules:
            host, _, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((f"/{path}", rule, action))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for is_strict, terms in ((False, self.soft), (True, self.strict)):
            for term in terms:
                found.add_word(term, (is_strict, term))
        found.make_automaton()
        return found

    def rule_for(self, host: str, path: str) -> tuple[str | None, str | None]:
        labels = host.split(".")
        fitting = [(len(rule), rule, action) for k in range(len(labels))
                   for prefix, rule, action in self.by_host.get(".".join(labels[k:]), ()) if path.startswith(prefix)]
        return max(fitting)[1:] if fitting else (None, None)

    def terms_in(self, url: str, automaton: ahocorasick.Automaton) -> tuple[list[str], list[str]]:
        """Distinct strict and soft terms that stand as whole words: no letter touches them."""
        strict, soft = set(), set()
        text = url.lower()
        for last, (is_strict, term) in automaton.iter(text):
            before, after = last - len(term), last + 1
            if not (before >= 0 and text[before].isalpha()) and not (after < len(text) and text[after].isalpha()):
                (strict if is_strict else soft).add(term)
        return sorted(strict), sorted(soft)


def url_verdict(url: Column, host: Column, path: Column, judge: UrlFilter) -> Column:
    @F.pandas_udf(VERDICT)
    def verdicts(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = judge.automaton()
        for urls, hosts, paths in parts:
            rows = []
            for u, h, p in zip(urls, hosts, paths, strict=True):
                rule, action = judge.rule_for(h, p)
                strict, soft = judge.terms_in(u or "", automaton)
                rejected = bool(strict) or len(soft) >= judge.soft_limit
                rows.append((h, p, rule, action or ("block" if rejected else "allow"), strict, soft))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    return verdicts(url, host, path)


def judged_urls(pages: DataFrame, judge: UrlFilter | None = None) -> DataFrame:
    """Add host, path, rule, verdict, strict_terms and soft_terms to pages, from the column url.

    host is what stands between the first :// and the next /, ? or #, with A-Z as
    a-z; path runs on to ? or #. A null url, or one without ://, has neither, fits no rule
    and is judged by its words alone; a null or empty one is allowed. Columns of pages
    with the new names are replaced. Repeated rows are judged alike.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    names = ("host", "path", "rule", "verdict", "strict_terms", "soft_terms")
    return (pages.drop(*names).withColumn("url verdict", url_verdict(F.col("url"), host, path, judge or UrlFilter()))
            .select("*", *(F.col("url verdict")[n].alias(n) for n in names)).drop("url verdict"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judged_urls(table(spark, folder, "pages").select("page_id", "url")).drop("url")
