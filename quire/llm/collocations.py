"""Phrases that a language uses far more often than the counts of their parts suggest.

Only one kind of window is counted: at every word the longest one, cut short where its piece of
text ends. Its words become columns, padded with nulls. The windows that begin with a phrase are
the phrase's occurrences, so a ROLLUP over these columns gives the counts of all shorter phrases
too, and the texts are never expanded into phrases of each length.

Most windows are rare. Before the ROLLUP, windows below the least count are cut down to the words
that matter for the sums: their last word goes, and the one before it as well if the words up to
there are rare too. So the ROLLUP shuffles a fraction of the windows, and its sums stay exact.
Windows are told apart by 64-bit hashes while they are sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.words import hash_words, mix, text_runs
from quire.operators.keyed import top_k_per_group
from quire.session import materialize
from quire.sources.tables import read_table

ship_by_value(__name__)

#: Texts whose equal windows are counted together before they are shuffled.
RUN_BYTES = 1 << 20
#: Bytes of windows that are dealt to buckets at a time, and that are summed up at a time after the shuffle.
DEALT_BYTES, CHUNK_BYTES = 1 << 24, 1 << 23
#: Bytes of windows that a bucket should have, and that are held at most to be dealt to chunks.
BUCKET_BYTES, HELD_BYTES = 1 << 24, 1 << 26
#: Buckets for each shuffle partition at least, and how many of them the windows of a frequent first word are spread over.
BUCKETS, SPREAD = 8, 16


def _byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte: what it becomes in a phrase, whether it belongs to words, whether it ends a piece."""
    breaks = np.zeros(256, bool)
    breaks[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = True
    inside = ~breaks
    inside[[0x20, 0x09]] = False
    spelling = np.where(inside, np.arange(256), 0x20).astype(np.uint8)
    spelling[0x41:0x5B] += 0x20
    return spelling, inside, breaks


_SPELLING, _INSIDE, _BREAKS = _byte_tables()
#: For hash_words, which takes 0 for a gap: NUL is a character like others and needs another value.
_WORDS = np.where(_INSIDE, np.where(_SPELLING == 0, 0xFF, _SPELLING), 0).astype(np.uint8)


def window_hashes(hashes: np.ndarray, piece: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of words in its window and the window's hash."""
    length, window = np.ones(len(hashes), np.int64), mix(hashes)
    for k in range(1, size):
        whole = piece[k:] == piece[:-k]
        length[:-k] += whole
        window[:-k] = np.where(whole, mix(window[:-k] + hashes[k:]), window[:-k])
    return length, window


def stretches(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given stretches of ``data`` one after the other, and where each begins and the last ends."""
    offsets = np.zeros(len(begin) + 1, np.int64)
    np.cumsum(end - begin, out=offsets[1:])
    return data[np.repeat(begin - offsets[:-1], end - begin) + np.arange(offsets[-1])], offsets


def longest_windows(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Count the windows of ``longest`` words in (lang, text): (lang, bucket, words, counts).

    A row holds many windows: ``words`` has a line for each, with single spaces and with fewer
    words where a piece ends, and ``counts`` their numbers as 32-bit integers. Windows that differ
    in their last word only are in the same bucket, and those with the same first word are in
    ``SPREAD`` buckets at most.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes, done = np.asarray(langs.indices).astype(np.uint64), 0
            for data, offsets in text_runs(batch.column(1), RUN_BYTES):
                hashes, starts, ends, first = hash_words(data, offsets, _WORDS)
                text = np.repeat(np.arange(done, done + len(offsets) - 1), np.diff(first))
                done += len(offsets) - 1
                if not len(hashes):
                    continue
                # Each break and each new text begins another piece.
                piece = np.cumsum(_BREAKS[data])[starts] + text
                length, window = window_hashes(hashes, piece, longest)
                _, at, count = np.unique(window + codes[text], return_index=True, return_counts=True)
                head = window_hashes(hashes, piece, longest - 1)[1][at] % np.uint64(SPREAD)
                group = codes[text[at]] * np.uint64(buckets) + mix(hashes[at] + head) % np.uint64(buckets)
                # Windows that begin alike go next to each other, where the shuffle packs them better.
                order = np.argsort(group << np.uint64(32) | hashes[at] >> np.uint64(32))
                at, count, group = at[order], count[order].astype(np.int32), group[order]
                # With one byte of each gap kept, a window and what ends it are one stretch of bytes.
                kept = _INSIDE[data]
                kept[1:] |= kept[:-1].copy()
                spelled, place = np.append(_SPELLING[data[kept]], np.uint8(0)), np.cumsum(kept) - 1
                lines, begin = stretches(spelled, place[starts[at]], place[ends[at + length[at] - 1] - 1] + 2)
                lines[begin[1:] - 1] = 0x0A
                borders = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
                rows = np.append(borders, len(at))
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(group[borders] // np.uint64(buckets))),
                    pa.array((group[borders] % np.uint64(buckets)).astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(borders), [None, pa.py_buffer(begin[rows].astype(np.int32)), pa.py_buffer(lines)]),
                    pa.Array.from_buffers(pa.binary(), len(borders), [None, pa.py_buffer((4 * rows).astype(np.int32)), pa.py_buffer(count)])],
                    names=["lang", "bucket", "words", "counts"])

    return docs.mapInArrow(lambda batches: joined(counted(batches)), "lang string, bucket int, words binary, counts binary")


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the rows of the same language and bucket, so that they hold many windows however many buckets there are."""
    def one_each(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches(held).group_by(["lang", "bucket"]).aggregate([("words", "list"), ("counts", "list")])
        for batch in found.to_batches():
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("bucket"), *(
                pc.binary_join(batch.column(f"{name}_list"), pa.scalar(b"")) for name in ("words", "counts"))], names=["lang", "bucket", "words", "counts"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= DEALT_BYTES:
            yield from one_each(held)
            held = []
    if held:
        yield from one_each(held)


def leading_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, sizes: Iterable[int]) -> np.ndarray:
    """For each of the sizes and each line of ``data`` the hash of the line's first so many words; 0 for none."""
    sizes, done = list(sizes), 0
    keys = np.zeros((len(sizes), len(begin)), np.uint64)
    while done < len(begin):
        last = max(done + 1, int(np.searchsorted(end, begin[done] + RUN_BYTES)))
        at, run = begin[done], slice(done, last)
        hashes, starts, _, _ = hash_words(data[at:end[last - 1]], np.array([0, end[last - 1] - at]), _WORDS)
        first, line = np.searchsorted(starts, begin[run] - at), np.searchsorted(end[run] - at, starts)
        for k, size in enumerate(sizes):
            keys[k, run] = window_hashes(hashes, line, size)[1][first] if size else 0
        done = last
    return keys


def lines_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines of ``data`` begin and end."""
    end = np.flatnonzero(data == 0x0A)
    return np.append(0, end[:-1] + 1), end


def chunks(data: np.ndarray, n: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deal windows and their counts to chunks of about ``CHUNK_BYTES``; those with the same first ``size`` words stay together."""
    count = -(-len(data) // CHUNK_BYTES)
    if count < 2:
        yield data, n
        return
    begin, end = lines_of(data)
    chunk = (mix(leading_hashes(data, begin, end, [size])[0]) % np.uint64(count)).astype(np.int32)
    order = np.argsort(chunk, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(chunk[order])) + 1):
        yield stretches(data, begin[rows], end[rows] + 1)[0], n[rows]


def without_rare_ends(windows: DataFrame, longest: int, least: int) -> DataFrame:
    """Sum up the windows and cut the rare ones to the words that matter: (lang, words, kept, n).

    ``kept`` is the number of words that count: all, without the last one, or without the last
    two. A bucket larger than a chunk is dealt to several by the words before the last. Only if
    its different windows alone take more than half of ``HELD_BYTES`` is it left whole.
    """
    def cut(lang: str, data: np.ndarray, n: np.ndarray, whole: bool) -> pa.RecordBatch:
        begin, end = lines_of(data)
        level, keys = np.full(len(n), 2), leading_hashes(data, begin, end, range(longest - 2, longest + 1))
        for k in () if whole else (2, 1):
            _, group = np.unique(keys[k], return_inverse=True)
            level[(level == k) & (np.bincount(group, n)[group] < least)] = k - 1
        found, total = [], []
        for k in range(3):
            rows = np.flatnonzero(level == k)
            _, at, group = np.unique(keys[k][rows], return_index=True, return_inverse=True)
            found.append(rows[at])
            total.append(np.bincount(group, n[rows]).astype(np.int64))
        found = np.concatenate(found)
        words, offsets = stretches(data, begin[found], end[found])
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(found)), pa.StringArray.from_buffers(len(found), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words)),
             pa.array((level[found] + longest - 2).astype(np.int32)), pa.array(np.concatenate(total))], names=["lang", "words", "kept", "n"])

    def different(data: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begin, end = lines_of(data)
        _, at, group = np.unique(leading_hashes(data, begin, end, [longest])[0], return_index=True, return_inverse=True)
        return stretches(data, begin[at], end[at] + 1)[0], np.bincount(group, n).astype(np.int64)

    def joined_up(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([words for words, _ in held]), np.concatenate([counts for _, counts in held])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(column[k].as_py() for column in batch.columns) for batch in batches for k in range(batch.num_rows))
        for (lang, _), bucket in groupby(rows, itemgetter(0, 1)):
            held, size, whole = [], 0, False
            for _, _, words, counts in bucket:
                if size > HELD_BYTES:
                    held = [different(*chunk) for chunk in chunks(*joined_up(held), longest - 1)]
                    size = sum(len(words) for words, _ in held)
                    if whole or size > HELD_BYTES // 2:
                        whole = True
                        yield from (cut(lang, *chunk, whole) for chunk in held)
                        held, size = [], 0
                held.append((np.frombuffer(words, np.uint8), np.frombuffer(counts, np.int32).astype(np.int64)))
                size += len(words)
            yield from (cut(lang, *chunk, whole) for chunk in chunks(*joined_up(held), longest - 1))

    return (windows.repartition("bucket").sortWithinPartitions("bucket", "lang").select("lang", "bucket", "words", "counts")
            .mapInArrow(summed, "lang string, words string, kept int, n bigint"))


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words: (lang, phrase, size, n), for n >= ``least``.

    The phrase is an array of words. Size 0 gives all words of a language, however few.
    """
    names = [f"word_{k}" for k in range(longest)]
    words = F.split("words", " ")
    # Every word begins a window, so windows take up to so many times the texts' bytes.
    window_bytes = longest * (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    buckets = max(BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), window_bytes // BUCKET_BYTES)
    windows = without_rare_ends(longest_windows(docs, longest, buckets), longest, least)
    columns = windows.select("lang", "n", *(F.when(F.col("kept") > k, F.get(words, F.lit(k))).alias(c) for k, c in enumerate(names)))
    summed = columns.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled"))
    # Each column that is summed over sets a bit, the last column the lowest.
    size = longest - F.length(F.replace(F.bin("rolled"), F.lit("0"), F.lit("")))
    phrase = F.filter(F.array(*names), lambda word: word.isNotNull())
    return (summed.select("lang", phrase.alias("phrase"), size.cast("int").alias("size"), "n")
            .where((F.size("phrase") == F.col("size")) & ((F.col("size") == 0) | (F.col("n") >= least))))


def parts(phrase: Column, size: Column) -> Column:
    """Every way to cut a phrase in two: structs of cut, left, right."""
    return F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("cut"), F.slice(phrase, F.lit(1), k).alias("left"), F.slice(phrase, k + 1, size - k).alias("right")))


def shorter_phrases(phrase: Column, size: Column) -> Column:
    """All phrases of two words or more that lie within a longer one."""
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda first: F.slice(phrase, first, length))))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3,
                 least: int = 10, part: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, count, left, right, total, score).

    A phrase has 2 to ``longest`` words and at least ``least`` occurrences. Its score is a million
    times count squared over the product of its two parts' counts ``left`` and ``right``, for the
    cut that gives the lowest score. ``total`` is the number of words of the language. A phrase is
    left out if a longer one that holds it has at least ``part`` percent of its occurrences.

    Words are what lies between spaces and tabs, with A-Z in lower case; punctuation and line ends
    separate pieces that no phrase spans. A null language counts as ``und``. Null and empty texts
    have no words, very long ones count whole, repeated rows count each time, and other columns
    play no part. Ties in the score go by count and then by the phrase's bytes.
    """
    if longest < 2:
        raise ValueError(f"phrases have two words or more, not {longest}")
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = materialize(phrase_counts(rows, longest, least), "phrase-counts")
    phrases = counts.where("size > 1")

    def counted(side: str) -> DataFrame:
        return counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").cast("decimal(19,0)").alias(f"{side}_count"))

    cuts = phrases.select("lang", "phrase", "n", F.inline(parts(F.col("phrase"), F.col("size"))))
    score = F.expr("1000000BD * n * n div (left_count * right_count)").alias("score")
    scored = (cuts.join(counted("left"), ["lang", "left"]).join(counted("right"), ["lang", "right"])
              .select("lang", "phrase", "n", F.struct(score, "cut", "left_count", "right_count").alias("cut"))
              .groupBy("lang", "phrase", "n").agg(F.min("cut").alias("cut")))
    inner = (phrases.where("size > 2").select("lang", "n", F.explode(shorter_phrases(F.col("phrase"), F.col("size"))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    left = scored.join(inner, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {part} * n"))
    named = left.select("lang", F.array_join("phrase", " ").alias("phrase"), F.col("n").alias("count"),
                        F.col("cut.left_count").cast("bigint").alias("left"), F.col("cut.right_count").cast("bigint").alias("right"),
                        F.col("cut.score").alias("score"))
    best = top_k_per_group(named, "lang", [F.desc("score"), F.desc("count"), F.asc("phrase")], top)
    totals = counts.where("size = 0 AND lang IS NOT NULL").select("lang", F.col("n").alias("total"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "count", "left", "right", "total", "score")


def collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of all documents."""
    found = collocations(read_table(spark, tables_dir, "documents"))
    return found.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("count").alias("a"), F.col("left").alias("l"),
                        F.col("right").alias("r"), F.col("total").alias("n"), "score")
