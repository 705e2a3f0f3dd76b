"""Credentials and random-looking strings in text.

Three fixed rules find secrets by their form. A pair of character Markov models finds others: one
learns how characters follow each other in random strings, one in the corpus's own ordinary
words and identifiers, and a string whose log-likelihood ratio favours the random model by far is
marked. Everything is made of Spark's built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern, the group that holds the secret, its least length, and text that a match can't lack."""

    name: str
    pattern: str
    group: int
    least: int
    needs: tuple[str, ...]


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, (":", "=")),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16, ("AKIA",)),
    Rule("hex", "[0-9a-f]{32,}", 0, 32, ()),
)
#: Strings that the models judge, and those the ordinary model learns from.
JUDGED = Rule("random", "[A-Za-z0-9+/_=-]{20,}", 0, 20, ())
ORDINARY = "[A-Za-z0-9+/_=-]{12,}"
#: A string is marked if the random model makes it at least e**12 times as likely.
LEAST_RATIO = 12.0

_SPANS = "array<struct<start:int,kind:int,end:int,secret:int,value:string>>"
#: Running sums over the finds of a text are made in runs of this many.
_RUN = 64
#: The models' characters lie between these code points.
_FIRST, _COUNT = ord("+"), ord("z") - ord("+") + 1


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_runs(values: Column) -> Column:
    """An array cut into arrays of ``_RUN`` items; the last may be shorter or empty."""
    numbers = lambda items: F.sequence(F.lit(0), F.floor(F.size(items) / _RUN).cast("int"))
    return bound(values, lambda items: F.transform(numbers(items), lambda n: F.slice(items, n * _RUN + 1, _RUN)))


def running(values: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every place of an array, all values before it combined, beginning with ``start``.

    Runs of values are combined first, so that a place looks at its own run and at one value
    for each run before it.
    """
    total = lambda of, first: F.aggregate(of, first, combine)

    def before_each(runs: Column) -> Column:
        return bound(F.transform(runs, lambda run: total(run, start)), lambda totals: F.flatten(F.transform(
            runs, lambda run, n: bound(total(F.slice(totals, F.lit(1), n), start), lambda before: F.transform(
                run, lambda _, k: total(F.slice(run, F.lit(1), k), before))))))
    return bound(in_runs(values), before_each)


def rule_spans(text: Column, rule: Rule, kind: int) -> Column:
    """All matches of a rule from left to right: start, end and where the secret in it starts.

    Positions are code points from 0. They add up from the lengths of the matches and of the
    text between them.
    """
    found, value = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)) for group in (0, rule.group))
    gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("found"), value.alias("value"))

    def spans(parts: Column) -> Column:
        before = running(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["found"])), F.lit(0), lambda x, y: x + y)

        def span(part: Column, at: Column) -> Column:
            start = at + F.length(part["gap"])
            end = start + F.length(part["found"])
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                            (end - F.length(part["value"])).alias("secret"), part["value"].alias("value"))
        return F.filter(F.zip_with(parts, before, span), lambda s: F.length(s["value"]) >= rule.least)

    possible = F.lit(not rule.needs)
    for needed in rule.needs:
        possible = possible | F.contains(text, F.lit(needed))
    return F.when(possible & text.rlike(rule.pattern), bound(parts, spans)).otherwise(F.array().cast(_SPANS))


def apart(judged: Column, base: Column) -> Column:
    """The judged spans that overlap no base span.

    In the order of their starts, each is compared with the furthest end of the base spans before
    it and with the next start after it.
    """
    none = F.lit(2**31 - 1)
    is_base = lambda span: span["kind"] < len(RULES)

    def kept(spans: Column) -> Column:
        reach = running(F.transform(spans, lambda s: F.when(is_base(s), s["end"]).otherwise(0)), F.lit(0), lambda x, y: F.greatest(x, y))
        following = F.reverse(running(F.reverse(F.transform(spans, lambda s: F.when(is_base(s), s["start"]).otherwise(none))), none, lambda x, y: F.least(x, y)))
        near = F.arrays_zip(spans.alias("span"), reach.alias("reach"), following.alias("following"))
        free = F.filter(near, lambda n: ~is_base(n["span"]) & (n["span"]["start"] >= n["reach"]) & (n["span"]["end"] <= n["following"]))
        return F.transform(free, lambda n: n["span"])
    return F.when((F.size(base) > 0) & (F.size(judged) > 0), bound(F.array_sort(F.concat(base, judged)), kept)).otherwise(judged)


def base_spans(text: Column) -> Column:
    return F.concat(*(rule_spans(text, rule, kind) for kind, rule in enumerate(RULES)))


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Strings to learn from: (value, random).

    Ordinary ones are the long words and identifiers of all documents in which no rule finds a
    secret. For random ones, every document adds digests of its text in two common alphabets.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    clean = ~text.rlike("|".join(rule.pattern for rule in RULES))
    digest = F.sha2(text, 256)
    return docs.select(F.explode(F.concat(
        F.transform(F.when(clean, F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0))).otherwise(F.array().cast("array<string>")),
                    lambda v: F.struct(v.alias("value"), F.lit(False).alias("random"))),
        F.array(F.struct(F.rtrim(F.base64(F.unhex(digest)), F.lit("=")).alias("value"), F.lit(True).alias("random")),
                F.struct(F.substring(digest, 1, 40).alias("value"), F.lit(True).alias("random"))))).alias("s")).select("s.*")


def learn(samples: DataFrame) -> list[float]:
    """For each pair of characters, how much its second one favours the random model (in nats).

    Counts are made in Spark over all samples; only one row for each pair and label comes back,
    at most twice the square of the number of characters.
    """
    chars = F.split("value", "")
    pairs = F.arrays_zip(chars.alias("a"), F.slice(chars, 2, F.greatest(F.length("value") - 1, F.lit(0))).alias("b"))
    counts = (samples.where(F.length("value") > 1).select("random", F.explode(pairs).alias("p"))
              .groupBy("random", F.ascii("p.a").alias("a"), F.ascii("p.b").alias("b")).count()
              .where(F.col("a").between(_FIRST, _FIRST + _COUNT - 1) & F.col("b").between(_FIRST, _FIRST + _COUNT - 1)))
    tables = {random: [[0.5] * _COUNT for _ in range(_COUNT)] for random in (True, False)}
    for row in counts.collect():
        tables[row["random"]][row["a"] - _FIRST][row["b"] - _FIRST] += row["count"]
    weights = []
    for random, ordinary in zip(tables[True], tables[False]):
        weights += [math.log(r / sum(random)) - math.log(o / sum(ordinary)) for r, o in zip(random, ordinary)]
    return weights


def log_ratio(value: Column, weights: list[float]) -> Column:
    """The log-likelihood ratio of a string under the two models."""
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")

    def step(state: Column, char: Column) -> Column:
        code = F.ascii(char) - _FIRST
        more = F.when(state["last"] >= 0, F.get(table, state["last"] * _COUNT + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (state["sum"] + F.coalesce(more, F.lit(0.0))).alias("sum"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.split(value, ""), start, step, lambda state: state["sum"])


def find_secrets(docs: DataFrame, weights: list[float], text_col: str = "text") -> DataFrame:
    """Find the secrets in every text.

    Returns ``doc`` (the whole input row as a struct), ``text``, ``base`` (what the fixed rules
    find) and ``spans`` (those and the models' finds that overlap none of them), both sorted by
    start and kind. Null texts count as empty. Matches of different rules may overlap.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc", "text", base_spans(F.col("text")).alias("base"),
                       rule_spans(F.col("text"), JUDGED, len(RULES)).alias("judged"))
    marked = F.filter(apart(F.col("judged"), F.col("base")), lambda j: log_ratio(j["value"], weights) >= LEAST_RATIO)
    return rows.select("doc", "text", F.array_sort("base").alias("base"), F.array_sort(F.concat("base", marked)).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(rule.name) for rule in (*RULES, JUDGED)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts by rule, a digest of the rules' finds, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, learn(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc.doc_id", *(count(k).alias(f"n_{rule.name}") for k, rule in enumerate(RULES)),
                        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with every secret replaced by ``mark``; names and signs before it stay.

    Each secret brings along the text since the furthest end before it. That text is cut from a
    stretch that holds a run of secrets, as every cut reads its source from the start.
    """
    def with_text_before(run: Column) -> Column:
        first = F.get(run, F.lit(0))["reach"]
        last = F.array_max(F.transform(run, lambda s: F.greatest(s["secret"], s["reach"])))
        return bound(F.substring(text, first + 1, last - first), lambda stretch: F.transform(run, lambda s: F.concat(
            F.substring(stretch, s["reach"] - first + 1, F.greatest(s["secret"] - s["reach"], F.lit(0))),
            F.when((s["secret"] >= s["reach"]) & (s["end"] > s["reach"]), F.lit(mark)).otherwise(F.lit("")))))

    def whole(order: Column) -> Column:
        reach = running(F.transform(order, lambda s: s["end"]), F.lit(0), lambda x, y: F.greatest(x, y))
        runs = in_runs(F.zip_with(order, reach, lambda s, r: F.struct(s["secret"].alias("secret"), s["end"].alias("end"), r.alias("reach"))))
        pieces = F.flatten(F.transform(F.filter(runs, lambda run: F.size(run) > 0), with_text_before))
        end = F.array_max(F.transform(order, lambda s: s["end"]))
        return F.concat(F.array_join(pieces, ""), F.substring(text, end + 1, F.length(text)))

    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["secret"].alias("secret"), s["end"].alias("end"))))
    return F.when(F.size(spans) > 0, bound(order, whole)).otherwise(text)


def without_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """All documents with the secrets in their texts replaced, and their length column corrected."""
    found = find_secrets(docs, learn(labelled_samples(docs, text_col)), text_col)
    changed = F.size("spans") > 0
    text = found.select("doc", F.when(changed, redacted(F.col("text"), F.col("spans"))).alias("new"))
    new = {text_col: F.coalesce("new", f"doc.{text_col}")}
    if length_col in docs.columns:
        new[length_col] = F.coalesce(F.length("new").cast(docs.schema[length_col].dataType), f"doc.{length_col}")
    return text.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
