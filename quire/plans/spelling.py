"""Words that may be misspellings of more frequent ones.

Comparing all pairs of words is out of the question, and so is comparing all words that look
alike: there may be too many of them too. Instead every word is written in all ways in which one
or two places of it are hidden, a place being a character or the gap between two. Words within a
distance of one or two edits have such a form in common. In each form only the most frequent word
matters, whoever else has it, so the work grows with the number of forms and not with pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.operators.keyed import global_positions
from quire.plans.text import word_count
from quire.session import materialize
from quire.sources.tables import read_table

ship_by_value(__name__)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_HIDDEN = np.uint64(0xD6E8FEB86659FD93)


def spread(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hidden_forms(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of the forms of equally long words, given as rows of code points.

    Yields (hidden places, array with a row for each word) piece by piece, so that a very long
    word takes no more memory at a time than its length.
    """
    count, n = codes.shape
    power = np.full(n + 3, _BASE)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    # before[k] is the hash of the first k characters, after[k] what those from k on add to a hash.
    letters = spread(codes.astype(np.uint64) + np.uint64(1))
    before, after = np.zeros((count, n + 1), np.uint64), np.zeros((count, n + 1), np.uint64)
    for k in range(n):
        before[:, k + 1] = before[:, k] * _BASE + letters[:, k]
        after[:, n - k - 1] = after[:, n - k] + letters[:, n - k - 1] * power[k]
    for taken in (0, 1):  # a gap is hidden, or a character
        for first in range(n + 1 - taken):
            start = first + taken
            begun = before[:, first] * _BASE + _HIDDEN
            yield 1, spread(begun * power[n - start] + after[:, start] + np.uint64(n + 1 - taken))[:, None]
            for then in (0, 1):
                second = np.arange(start, n + 1 - then)
                middle = before[:, second] + (begun - before[:, start])[:, None] * power[second - start]
                whole = (middle * _BASE + _HIDDEN) * power[n - then - second] + after[:, second + then]
                yield 2, spread(whole + np.uint64(n + 2 - taken - then))


def word_forms(words: DataFrame) -> DataFrame:
    """The forms of (word, place, tier): (form, hidden, place, tier), each form of a word once or more."""
    def formed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            place, tier = (np.asarray(batch.column(k)) for k in (1, 2))
            lengths = np.array([len(t) for t in texts])
            for n in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == n)
                codes = np.frombuffer("".join(texts[k] for k in rows).encode("utf-32-le"), np.uint32).reshape(len(rows), n)
                for hidden, forms in hidden_forms(codes):
                    own = np.repeat(rows, forms.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(forms.ravel().view(np.int64)), pa.array(np.full(len(own), hidden, np.int8)), pa.array(place[own]), pa.array(tier[own])],
                        names=["form", "hidden", "place", "tier"])

    return words.select("word", "place", "tier").mapInArrow(formed, "form bigint, hidden tinyint, place bigint, tier bigint")


def misspelled_words(counts: DataFrame) -> DataFrame:
    """For each of (word, count) the more frequent word it may be meant to be.

    Returns (word, count, suggestion, suggestion_count, distance) for words that have one within
    two edits of single characters. The nearest counts, then the most frequent, then the first in
    UTF-8 byte order. Words of any length take part; the forms of a word grow with the square of
    its length. Forms are told apart by 64-bit hashes.
    """
    placed = materialize(global_positions(counts.select("word", "count"), [F.desc("count"), F.asc("word")], pos="place"), "ranked-words")
    # Words with the same count can't suggest each other: only places before their tier count.
    tiers = placed.groupBy("count").agg(F.min("place").alias("tier"))
    words = materialize(placed.join(tiers, "count"), "words")
    # A word has a hundred forms and more, so even a small vocabulary is work for many tasks.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forms = word_forms(words.repartition(tasks, "place"))
    first = forms.groupBy("form", "hidden").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    # The nearest and then the most frequent word is the least number.
    order = (F.col("hidden").cast("bigint") * F.lit(1 << 60) + F.col("first")).alias("order")
    best = (forms.join(first.drop("last"), ["form", "hidden"]).where("first < tier").select("place", order)
            .groupBy("place").agg(F.min("order").alias("order"))
            .select("place", (F.col("order") % (1 << 60)).alias("meant"), F.shiftright("order", 60).cast("int").alias("distance")))
    meant = words.select(F.col("place").alias("meant"), F.col("word").alias("suggestion"), F.col("count").alias("suggestion_count"))
    return best.join(words, "place").join(meant, "meant").select("word", "count", "suggestion", "suggestion_count", "distance")


def misspelled_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word of the corpus the more frequent word that it may be a misspelling of."""
    return misspelled_words(word_count(read_table(spark, tables_dir, "text_lines")))
