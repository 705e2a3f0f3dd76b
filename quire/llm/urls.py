"""Allow and block decisions for page addresses: host rules first, then a weighted vocabulary.

One Aho-Corasick pass finds every vocabulary term in an address. A term counts only where no
letter or digit touches it, so that a word within a longer one is no hit. One strict term, or
several different soft ones, block the address.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.functions.shipping import ship_by_value
from quire.sources.tables import read_table

ship_by_value(__name__)

#: Terms of which one is enough.
STRICT_TERMS = ("casino", "casinos", "porn", "porno", "xxx", "poker", "viagra", "cialis", "escort", "escorts",
                "hentai", "camgirls", "adult", "sportsbook", "jackpot", "warez", "keygen", "spam", "payday-loan", "payday-loans")
#: Terms that say little alone.
SOFT_TERMS = ("win", "bet", "bets", "betting", "slots", "bonus", "prize", "lottery", "cheap", "pills", "pharmacy", "loan",
              "loans", "credit", "sex", "nude", "dating", "singles", "torrent", "crack", "serial", "replica",
              "free", "deal", "deals", "coupon", "click", "earn", "cash")
SOFT_HITS = 2

#: (verdict, host, path): the rule fits the host and its subdomains where the path starts so.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

JUDGED_SCHEMA = "struct<rule: string, verdict: string, strict_terms: array<string>, soft_terms: array<string>>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part after the first '://' up to '/', '?' or '#', with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to '?' or '#'; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def find_terms(address: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Different vocabulary terms in an address that no letter or digit touches."""
    found = set()
    for last, term in automaton.iter(address):
        first = last - len(term) + 1
        if not (first and address[first - 1].isalnum()) and not address[last + 1:last + 2].isalnum():
            found.add(term)
    return found


def longest_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest of the rules that fit, as (rule, verdict); ``rules`` has (path, verdict) by host."""
    best = None
    while host:
        for start, verdict in rules.get(host, ()):
            if path.startswith(start) and (best is None or len(host + start) > len(best[0])):
                best = host + start, verdict
        host = host.partition(".")[2]
    return best


def judge(strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS, soft_hits: int = SOFT_HITS,
          rules: tuple[tuple[str, str, str], ...] = RULES) -> Callable[[Column, Column, Column], Column]:
    """A column function of url, host and path: the rule that fits, the verdict and the terms found.

    Terms and rules are lists that the caller holds, so their size doesn't grow with the data.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, path in rules:
        by_host.setdefault(host, []).append((path, verdict))
    strict_set = frozenset(strict)
    built: list[ahocorasick.Automaton] = []

    @F.arrow_udf(JUDGED_SCHEMA)
    def judged(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        if not built:
            automaton = ahocorasick.Automaton()
            for term in {*strict, *soft}:
                automaton.add_word(term, term)
            automaton.make_automaton()
            built.append(automaton)
        rows = []
        for url, host, path in zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist()):
            terms = find_terms((url or "").lower(), built[0])
            hard, weak = sorted(terms & strict_set), sorted(terms - strict_set)
            rule, verdict = longest_rule(host, path, by_host) or (
                None, "block" if hard or len(weak) >= soft_hits else "allow")
            rows.append({"rule": rule, "verdict": verdict, "strict_terms": hard, "soft_terms": weak})
        return pa.array(rows, pa.struct([("rule", pa.string()), ("verdict", pa.string()),
                                         ("strict_terms", pa.list_(pa.string())), ("soft_terms", pa.list_(pa.string()))]))
    return judged


def judge_urls(pages: DataFrame, url_col: str = "url", decide: Callable | None = None) -> DataFrame:
    """Judge every row's address.

    Returns ``page`` (the whole input row as a struct), ``host``, ``path``, ``rule``, ``verdict``
    and the terms found. Null addresses and those without '://' have an empty host and path and no
    rule; the vocabulary decides.
    """
    url = F.col(url_col).cast("string")
    rows = pages.select(F.struct("*").alias("page"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    return rows.select("page", "host", "path", (decide or judge())("url", "host", "path").alias("found")).select(
        "page", "host", "path", "found.*")


def url_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    found = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    return found.select("page.page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")
