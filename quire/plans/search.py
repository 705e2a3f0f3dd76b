"""Searching files of text: phrases word for word, and keyword queries ranked by relevance.

Both answer many queries in one run over an index of the lines. ``*_query(spark, tables_dir)``
takes its queries from the ``string_pairs`` table and searches the ``text_lines`` table. Each
``*_SQL`` constant states the same result in DuckDB SQL over views of these names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.functions.text import base_name, tokens
from quire.operators.keyed import top_k_per_group
from quire.operators.text import word_file_counts
from quire.session import materialize
from quire.sources.tables import read_table

ship_by_value(__name__)

_SQL_TOKENS = r"regexp_extract_all({}, '[^ \t\n\r\f]+')"
_SQL_FILE = "regexp_extract(path, '[^/]*$')"


# --- phrases ------------------------------------------------------------------------------------

#: Longer phrases are looked up by a run of so many of their words.
RUN_WORDS = 3
#: Bits that sort out runs of words which are in no phrase.
FILTER_BITS = 1 << 26


def word_runs(words: str, size: int) -> Column:
    """An array of (at, run): every ``size`` consecutive words, joined by spaces; null if there are fewer."""
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda at: F.struct(
        at.alias("at"), F.array_join(F.slice(words, at + 1, F.lit(size)), " ").alias("run"))))


def may_be_in(runs: DataFrame) -> Column:
    """Whether ``run`` may be one of ``runs``. Few others pass, and no run that is there is missed.

    The filter has a fixed size, so it goes to every task, whatever the number of runs.
    """
    place = F.pmod(F.xxhash64("run"), F.lit(FILTER_BITS))
    bits = runs.select(place.alias("place")).groupBy(F.expr("place div 64").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    shared = runs.sparkSession.sparkContext.broadcast(table)

    def known(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63) & 1).astype(bool))

    return F.pandas_udf(known, "boolean")(place)


def phrase_search(lines: DataFrame, phrases: DataFrame, phrase: str = "phrase") -> DataFrame:
    """(phrase, file, hits): how often each phrase occurs in each file, overlaps included.

    A phrase's words have to follow each other within one line; what separates them plays no part,
    so the result has them joined by single spaces. All runs of up to ``RUN_WORDS`` words are
    counted that may be in a phrase, which answers phrases of that length. A longer phrase is
    looked up by its rarest run and compared with the line around it. So the work grows with the
    text, not with the phrases that share a frequent word.
    """
    sought = phrases.select(tokens(phrase).alias("words")).where(F.size("words") > 0).distinct()
    sought = materialize(sought.select(F.array_join("words", " ").alias("phrase"), "words", F.size("words").alias("length"),
                                       F.monotonically_increasing_id().alias("number")), "phrases")
    short, long = sought.where(F.col("length") <= RUN_WORDS), sought.where(F.col("length") > RUN_WORDS)
    places = long.select("number", "length", F.inline(word_runs("words", RUN_WORDS)))
    asked = materialize(short.select(F.col("phrase").alias("run")).unionByName(places.select("run")).distinct(), "phrase-runs")

    texts = lines.select(base_name("path").alias("file"), tokens("value").alias("words"))
    runs = F.flatten(F.array_compact(F.array(*(word_runs("words", size) for size in range(1, RUN_WORDS + 1)))))
    counts = texts.select("file", F.inline(runs)).where(may_be_in(asked)).groupBy("run", "file").agg(F.count("*").alias("hits"))
    counts = materialize(counts.join(asked, "run"), "run-counts")
    hits = counts.join(short.select(F.col("phrase").alias("run")), "run").select(F.col("run").alias("phrase"), "file", "hits")

    rarest = (places.join(counts.groupBy("run").agg(F.sum("hits").alias("n")), "run").groupBy("number", "length")
              .agg(F.min(F.struct("n", "at", "run")).alias("rarest"), F.count("*").alias("known"))
              .where(F.col("known") == F.col("length") - RUN_WORDS + 1))
    anchors = materialize(rarest.join(long.select("number", "phrase"), "number").select(
        "phrase", "length", F.col("rarest.run").alias("run"), F.col("rarest.at").alias("place")), "rarest-runs")
    start = F.col("at") - F.col("place")
    around = F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")
    whole = (texts.select("file", "words", F.inline(word_runs("words", RUN_WORDS))).where(may_be_in(anchors))
             .join(anchors, "run").where((start >= 0) & (around == F.col("phrase"))))
    return hits.unionByName(whole.groupBy("phrase", "file").agg(F.count("*").alias("hits")))


PHRASE_SEARCH_SQL = f"""
WITH phrases AS (SELECT DISTINCT array_to_string(w, ' ') AS phrase, len(w) AS n FROM (SELECT {_SQL_TOKENS.format('"left"')} AS w FROM string_pairs) WHERE len(w) > 0),
     lines AS (SELECT {_SQL_FILE} AS file, {_SQL_TOKENS.format("value")} AS w FROM text_lines),
     runs AS (SELECT file, n, w, unnest(generate_series(1, len(w) - n + 1)) AS k FROM lines, (SELECT DISTINCT n FROM phrases))
SELECT phrase, file, count(*)::BIGINT AS hits
FROM (SELECT file, n, array_to_string(w[k:k + n - 1], ' ') AS phrase FROM runs) JOIN phrases USING (phrase, n) GROUP BY phrase, file"""


def phrase_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files in which the left texts of all string pairs occur word for word."""
    return phrase_search(read_table(spark, tables_dir, "text_lines"), read_table(spark, tables_dir, "string_pairs"), "left")


# --- ranked search ------------------------------------------------------------------------------

#: A word's postings are kept in blocks of similar weight; a weight of 1 spans so many blocks.
BLOCKS = 16
#: How far the weight of a word grows with its occurrences, and how much a file's length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Postings in a slice of the index, words of queries in a share of them, and pairs that are scored at once.
SLICE_POSTINGS, SHARE_WORDS, STRIP = 1 << 19, 1 << 17, 1 << 20


def ranking_index(lines: DataFrame) -> DataFrame:
    """(word, file, block, score, ceiling): what each word adds to the relevance of each file.

    The scores are those of BM25. A posting's ``ceiling`` is the most that any posting of its
    word and ``block`` can add. Blocks are cut by score, so building them needs no ranking.
    """
    counts = materialize(word_file_counts(lines), "word-file-counts")
    lengths = counts.groupBy("file").agg(F.sum("count").alias("length"))
    files, mean = lengths.agg(F.count("*"), F.avg("length")).first()
    spread = counts.groupBy("word").agg(F.count("*").alias("df")).select(
        "word", F.log(1 + (F.lit(files) - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("rarity"))
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean))
    weight = (1 + SATURATION) * F.col("count") / (F.col("count") + norm)
    weighed = counts.join(lengths, "file").select("word", "file", weight.alias("weight")).withColumn("block", F.ceil(F.col("weight") * BLOCKS).cast("int"))
    return weighed.join(spread, "word").select("word", "file", "block", (F.col("rarity") * F.col("weight")).alias("score"),
                                               (F.col("rarity") * F.col("block") / BLOCKS).alias("ceiling"))


def needed_blocks(index: DataFrame, words: DataFrame, top: int, rounding: float) -> DataFrame:
    """The blocks (query, word, block, bar) that can hold one of a query's ``top`` files.

    The best blocks of a single word already have ``top`` files, so their lowest score is a bar
    that every result has to reach. Words that can't reach it together, even with their highest
    scores, bring no file in by themselves. Nor does a block that can't with all other words.
    """
    blocks = index.groupBy("word", "block").agg(F.count("*").alias("files"), F.max("ceiling").alias("ceiling"), F.min("score").alias("least"))
    downwards = Window.partitionBy("word").orderBy(F.desc("block"))
    blocks = materialize(blocks.select("*", F.sum("files").over(downwards).alias("reached"), F.first("ceiling").over(downwards).alias("most")), "blocks")
    bars = blocks.where(F.col("reached") >= top).groupBy("word").agg(F.max("least").alias("bar"))
    asked = words.join(blocks.select("word", "most").distinct(), "word").join(bars, "word", "left")
    query = Window.partitionBy("query")
    weaker = query.orderBy("most", "word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asked = asked.select("query", "word", F.coalesce(F.max("bar").over(query), F.lit(0.0)).alias("bar"), F.sum("most").over(weaker).alias("together"),
                         (F.sum("most").over(query) - F.col("most")).alias("others")).where(F.col("together") >= F.col("bar") - rounding)
    return asked.join(blocks.select("word", "block", "ceiling"), "word").where(F.col("ceiling") + F.col("others") >= F.col("bar") - rounding).select(
        "query", "word", "block", "bar")


def index_slices(postings: DataFrame, slices: int) -> DataFrame:
    """Pack (number, file, block, score) in slices, one to a row. A slice has all postings of its files."""
    def packed(table: pa.Table) -> pa.Table:
        files = table["file"].unique().cast(pa.binary()).sort().cast(pa.string())  # in the order of their bytes
        file = pc.index_in(table["file"], files).to_numpy().astype(np.int32)
        number = table["number"].to_numpy()
        order = np.lexsort((file, number))
        return pa.table({"files": pa.array([files.to_pylist()]), **{name: pa.array([values[order].tobytes()], pa.binary()) for name, values in (
            ("numbers", number), ("places", file), ("blocks", table["block"].to_numpy()), ("scores", table["score"].to_numpy()))}})

    return postings.groupBy(F.pmod(F.xxhash64("file"), F.lit(slices)).alias("slice")).applyInArrow(
        packed, "files array<string>, numbers binary, places binary, blocks binary, scores binary")


def query_shares(words: DataFrame, shares: int) -> DataFrame:
    """Pack the queries' words (query, number, least, bar) in shares, one to a row. A share has all words of its queries."""
    def packed(table: pa.Table) -> pa.Table:
        columns = {name: table[name].to_numpy() for name in ("query", "number", "least", "bar")}
        order = np.lexsort((columns["number"], columns["query"]))
        return pa.table({f"q_{name}": pa.array([values[order].tobytes()], pa.binary()) for name, values in columns.items()})

    return words.groupBy(F.pmod(F.xxhash64("query"), F.lit(shares)).alias("share")).applyInArrow(
        packed, "q_query binary, q_number binary, q_least binary, q_bar binary")


def spans(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the given spans in a row, and for each the number of its span."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + (starts - (np.cumsum(sizes) - sizes))[owner], owner


def strips(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut items into runs that have about ``STRIP`` together, one item at least."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + STRIP, "right")))
        yield first, end
        first = end


def best_of_slices(slices: DataFrame, shares: DataFrame, top: int, decimals: int) -> DataFrame:
    """(query, file, units): each query's ``top`` files of each slice, if they reach its bar.

    ``units`` is the score, counted in the last of its decimals. Every share of queries meets every
    slice in a task that reads both, so neither postings nor candidates are shuffled.
    """
    unit = 10 ** decimals

    def answered(row: dict) -> Iterator[pa.RecordBatch]:
        files = pa.array(row["files"], pa.string())
        numbers, places, blocks, scores = (np.frombuffer(row[c], kind) for c, kind in (
            ("numbers", np.int64), ("places", np.int32), ("blocks", np.int32), ("scores", np.float64)))
        query, number, least, bar = (np.frombuffer(row[f"q_{c}"], kind) for c, kind in (
            ("query", np.int64), ("number", np.int64), ("least", np.int32), ("bar", np.float64)))
        known, starts, sizes = np.unique(numbers, return_index=True, return_counts=True)
        keys = np.repeat(np.arange(len(known)), sizes) * len(files) + places
        word = np.minimum(np.searchsorted(known, number), len(known) - 1)
        here = known[word] == number
        query, word, least, bar = query[here], word[here], least[here], bar[here]
        ids, first, terms = np.unique(query, return_index=True, return_counts=True)
        bars = np.maximum.reduceat(bar, first) if len(ids) else bar
        leading = np.where(least >= 0, sizes[word], 0)
        for low, high in strips(np.add.reduceat(leading, first) if len(ids) else terms):
            a, b = first[low], first[high - 1] + terms[high - 1]
            at, term = spans(starts[word[a:b]], leading[a:b])
            needed = blocks[at] >= least[a:b][term]
            owner = np.repeat(np.arange(low, high), terms[low:high])
            which, file = np.divmod(np.unique(owner[term[needed]] * len(files) + places[at[needed]]), len(files))
            totals = np.zeros(len(which))
            for start, end in strips(terms[which]):
                # A query's words are added up in the same order for every file.
                term, pair = spans(first[which[start:end]], terms[which[start:end]])
                sought = word[term] * len(files) + file[start:end][pair]
                found = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
                totals[start:end] = np.bincount(pair, np.where(keys[found] == sought, scores[found], 0), end - start)
            good = totals >= bars[which] - 2 / unit
            which, file, units = which[good], file[good], np.floor(totals[good] * unit + 0.5).astype(np.int64)
            order = np.lexsort((file, -units, which))
            which = which[order]
            best = np.arange(len(which)) - np.searchsorted(which, which) < top
            yield pa.RecordBatch.from_arrays([pa.array(ids[which[best]]), files.take(pa.array(file[order[best]])), pa.array(units[order[best]])],
                                             names=["query", "file", "units"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from answered(batch.slice(k, 1).to_pylist()[0])

    return slices.hint("shuffle_replicate_nl").crossJoin(shares).mapInArrow(joined, "query bigint, file string, units bigint")


def ranked_search(lines: DataFrame, queries: DataFrame, query: str = "query", top: int = 10, decimals: int = 6) -> DataFrame:
    """(query, rank, file, score): the ``top`` most relevant files for each distinct query.

    Files from the needed blocks are candidates, and only these are scored with all words of the
    query; the result is the same as if every file were. The index is cut into slices of files, and
    each gives its best files only, so what is shuffled grows with the results and not with the
    candidates. Scores are rounded to ``decimals``, and equal ones go by the file's bytes. A query
    without any known word has no rows.
    """
    index = materialize(ranking_index(lines), "ranking-index")
    # Queries can be long, so they go by number until the end.
    texts = materialize(queries.select(F.col(query).alias("text")).distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    words = materialize(texts.select("query", F.explode(F.array_distinct(tokens("text"))).alias("word")), "query-words")
    needed = needed_blocks(index, words, top, 2 * 10.0 ** -decimals).groupBy("query", "word").agg(F.min("block").alias("least"), F.first("bar").alias("bar"))
    numbers = materialize(words.select("word").distinct().withColumn("number", F.monotonically_increasing_id()), "word-numbers")
    # Words that bring in no file by themselves add to the scores only.
    asked = words.join(needed, ["query", "word"], "left").join(numbers, "word").select(
        "query", "number", F.coalesce("least", F.lit(-1)).alias("least"), F.coalesce("bar", F.lit(0.0)).alias("bar"))
    shares = materialize(query_shares(asked, math.ceil(words.count() / SHARE_WORDS) or 1), "query-shares")
    postings = index.join(numbers, "word").select("number", "file", "block", "score")
    slices = materialize(index_slices(postings, math.ceil(index.count() / SLICE_POSTINGS) or 1), "index-slices")
    best = top_k_per_group(best_of_slices(slices, shares, top, decimals), "query", [F.desc("units"), F.asc("file")], top)
    return best.join(texts, "query").select(F.col("text").alias("query"), "rank", "file", (F.col("units") / F.lit(10.0 ** decimals)).alias("score"))


RANKED_SEARCH_SQL = f"""
WITH counts AS (SELECT file, word, count(*) AS tf FROM (SELECT {_SQL_FILE} AS file, unnest({_SQL_TOKENS.format("value")}) AS word FROM text_lines) GROUP BY file, word),
     files AS (SELECT file, sum(tf) AS length FROM counts GROUP BY file),
     spread AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
     total AS (SELECT count(*) AS n, avg(length) AS mean FROM files),
     queries AS (SELECT DISTINCT query, unnest({_SQL_TOKENS.format("query")}) AS word FROM (SELECT DISTINCT "right" AS query FROM string_pairs)),
     scored AS (SELECT query, file, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
                FROM queries JOIN counts USING (word) JOIN spread USING (word) JOIN files USING (file), total GROUP BY query, file)
SELECT query, rank, file, score
FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, file)::INT AS rank FROM scored) WHERE rank <= 10"""


def ranked_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most relevant files for the right text of every string pair."""
    return ranked_search(read_table(spark, tables_dir, "text_lines"), read_table(spark, tables_dir, "string_pairs"), "right")
