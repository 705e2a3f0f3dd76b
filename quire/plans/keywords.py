"""Key words of files: words ranked by how central they are among their neighbours.

The words of a file form a graph in which words that stand side by side are linked, and rank flows
along the links. A file's text is brought together once and ranked in one task; files too large for
that are ranked by repeated joins of links with scores. ``key_words_query(spark, tables_dir)`` runs
the job over the ``text_lines`` table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value
from quire.functions.text import base_name, tokens
from quire.operators.text import word_file_counts
from quire.session import materialize
from quire.sources.tables import read_table

ship_by_value(__name__)

#: The share of a word's rank that it passes on to its neighbours.
DAMPING = 0.85
#: Characters of text up to which a file is ranked in one task.
FILE_CHARS = 1 << 22


def word_links(lines: DataFrame) -> DataFrame:
    """(file, low, high, weight): how often two different words stand side by side in a file's lines, in either order."""
    words = lines.select(base_name("path").alias("file"), tokens("value").alias("words")).where(F.size("words") > 1)
    others = F.size("words") - 1
    pairs = F.zip_with(F.slice("words", 1, others), F.slice("words", 2, others),
                       lambda a, b: F.struct(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")))
    return (words.select("file", F.explode(pairs).alias("pair")).select("file", "pair.*").where("low != high")
            .groupBy("file", "low", "high").agg(F.count("*").alias("weight")))


def settled_scores(links: DataFrame, words: DataFrame, accuracy: float) -> DataFrame:
    """(node, score) that solve score = own + DAMPING * (neighbours' scores, weighted) / degree.

    ``links`` has (source, target, weight) in both directions, ``words`` (node, file, degree, own,
    score) with a first guess. Chebyshev's iteration takes about half the steps of a plain one. It
    ends once no score can be off by more than ``accuracy`` of its value: a step that would change a
    file's scores by r at most leaves them within r / (1 - DAMPING) of the solution.
    """
    state, momentum = words.withColumn("previous", F.col("score")), 1.0
    while True:
        received = links.join(state.select(F.col("node").alias("source"), "score"), "source").groupBy(
            F.col("target").alias("node")).agg(F.sum(F.col("weight") * F.col("score")).alias("received"))
        following = F.col("own") + DAMPING * F.col("received") / F.col("degree")
        state = materialize(state.join(received, "node").select(
            "node", "file", "degree", "own", (momentum * (following - F.col("previous")) + F.col("previous")).alias("score"),
            F.col("score").alias("previous"), F.abs(following - F.col("score")).alias("change")), "word-scores")
        near = F.max("change") <= accuracy / 2 * (1 - DAMPING) * F.min("previous")
        if state.groupBy("file").agg(near.alias("near")).where("NOT near").isEmpty():
            return state.select("node", F.col("previous").alias("score"))
        momentum = 1 / (1 - DAMPING ** 2 * (momentum / 4 if momentum > 1 else 1 / 2))


def ranks_of_file(pairs: pd.DataFrame, accuracy: float) -> pd.DataFrame:
    """Rank the words of one file, given as (file, low, high, weight). A word paired with itself is no link."""
    codes, words = pd.factorize(pd.concat([pairs["low"], pairs["high"]], ignore_index=True))
    low, high = codes[:len(pairs)], codes[len(pairs):]
    linked, n = low != high, len(words)
    low, high, weight = low[linked], high[linked], pairs["weight"].to_numpy()[linked]
    flow = lambda score: np.bincount(low, weight * score[high], n) + np.bincount(high, weight * score[low], n)
    degree = flow(np.ones(n))
    alone = degree == 0
    base = (1 - DAMPING) / (n - DAMPING * alone.sum())
    links = np.where(alone, 1, degree)
    # As below, scores are ranks per link, and a step that changes them by r leaves them within r / (1 - DAMPING).
    score, change = np.full(n, 1 / max(1, degree.sum())), np.inf
    while change > accuracy / 2 * (1 - DAMPING) * score.min():
        following = (base + DAMPING * flow(score)) / links
        change, score = np.abs(following - score).max(), following
    return pd.DataFrame({"file": pairs["file"].iloc[0], "word": words, "rank": score * links})


def ranked_by_file(lines: DataFrame, accuracy: float) -> DataFrame:
    """(file, word, rank) for files that fit in a task each. Only their text is shuffled, and only once."""
    words = lines.select(base_name("path").alias("file"), "value").repartition("file").select("file", tokens("value").alias("words"))
    # The last word of a line is paired with itself, so that words without neighbours are there too.
    following = F.concat(F.slice("words", F.lit(2), F.size("words")), F.slice("words", -1, 1))
    pairs = F.zip_with("words", following, lambda a, b: F.struct(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")))
    counted = words.where(F.size("words") > 0).select("file", F.inline(pairs)).groupBy("file", "low", "high").agg(F.count("*").alias("weight"))
    return counted.groupBy("file").applyInPandas(lambda found: ranks_of_file(found, accuracy), "file string, word string, rank double")


def key_words(lines: DataFrame, accuracy: float = 0.001) -> DataFrame:
    """(file, word, rank) for every word of every file; a file's ranks sum to 1.

    A word passes ``DAMPING`` of its rank on to its neighbours, in proportion to how often they stand
    beside it, and a word without neighbours to all words of the file alike. The rest is dealt evenly.
    Ranks are within ``accuracy`` of the exact ones, relative to each.
    """
    files = lines.where("path IS NOT NULL").select(base_name("path").alias("path"), "value")
    large = materialize(files.groupBy("path").agg(F.sum(F.length("value")).alias("chars")).where(F.col("chars") > FILE_CHARS).select("path"), "large-files")
    if large.isEmpty():
        return ranked_by_file(files, accuracy)
    few = F.broadcast(large)
    return ranked_by_file(files.join(few, "path", "left_anti"), accuracy).unionByName(
        ranked_by_joins(files.join(few, "path", "left_semi"), accuracy))


def ranked_by_joins(lines: DataFrame, accuracy: float) -> DataFrame:
    """(file, word, rank) for files of any size, by repeated joins over all of their links."""
    pairs = materialize(word_links(lines), "word-links")
    ends = F.explode(F.array("low", "high")).alias("word")
    degrees = pairs.select("file", ends, "weight").groupBy("file", "word").agg(F.sum("weight").alias("degree"))
    words = materialize(word_file_counts(lines).select("file", "word").join(degrees, ["file", "word"], "left")
                        .withColumn("node", F.monotonically_increasing_id()), "words")
    # Words without neighbours all have the same rank, which is also what every word gets besides its neighbours' part.
    files = words.groupBy("file").agg(F.count("*").alias("n"), F.count_if(F.col("degree").isNull()).alias("alone"), F.sum("degree").alias("links"))
    files = files.withColumn("base", (1 - DAMPING) / (F.col("n") - DAMPING * F.col("alone")))
    words = materialize(words.join(files, "file"), "words-of-files")

    # Scores are ranks per link, which differ little between words.
    guess = (1 - F.col("alone") * F.col("base")) / F.col("links")
    linked = words.where("degree IS NOT NULL").select("node", "file", "degree", (F.col("base") / F.col("degree")).alias("own"), guess.alias("score"))
    low = words.select("file", F.col("word").alias("low"), F.col("node").alias("a"))
    high = words.select("file", F.col("word").alias("high"), F.col("node").alias("b"))
    both = F.inline(F.array(*(F.struct(F.col(s).alias("source"), F.col(t).alias("target")) for s, t in ("ab", "ba"))))
    links = materialize(pairs.join(low, ["file", "low"]).join(high, ["file", "high"]).select("weight", both), "node-links")
    scores = settled_scores(links, linked, accuracy)
    return words.join(scores, "node", "left").select("file", "word", F.coalesce(F.col("score") * F.col("degree"), "base").alias("rank"))


def key_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_words(read_table(spark, tables_dir, "text_lines"))
