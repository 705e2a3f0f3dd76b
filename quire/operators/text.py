"""Text operators: tokenizing lines and building per-file postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import base_name, tokens


def tokenize(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = (), word: str = "word",
             position: str | None = None) -> DataFrame:
    """One row per token occurrence, keeping the columns in ``keep``.

    Lines without tokens produce no rows. With ``position`` set, the 0-based index of the token
    within its line is added.
    """
    cols = [F.col(c) for c in keep]
    if position:
        return lines.select(*cols, F.posexplode(tokens(value)).alias(position, word)) \
            .withColumn(position, F.col(position).cast("int"))
    return lines.select(*cols, F.explode(tokens(value)).alias(word))


def word_file_counts(lines: DataFrame, path: str = "path", value: str = "value") -> DataFrame:
    """(file, word, count): occurrences of each word in each file, by base name.

    The explode feeds a partial aggregate, so each task ships at most one row per distinct
    (file, word) it saw, however skewed the words are.
    """
    toks = tokenize(lines.select(base_name(path).alias("file"), F.col(value)), value, keep=("file",))
    return toks.groupBy("file", "word").agg(F.count(F.lit(1)).alias("count"))


def postings(file_counts: DataFrame) -> DataFrame:
    """(word, entries): per word, the array of (file, count) structs sorted by file.

    Counting per (word, file) happens before the gather, so the list holds one entry per file.
    """
    return (file_counts
            .groupBy("word")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("file"), F.col("count")))).alias("entries")))
