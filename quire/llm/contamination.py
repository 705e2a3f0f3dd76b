"""Benchmark passages in documents, found by Wu-Manber search over words.

Every run of ``window`` consecutive words of a benchmark item is a test string; an item with
fewer words is one test string of its own. A table says for each block of two words how far the
search may move on before a test string can end, so most places of a document are never looked
at. Where a string may end, the hash of its last block selects a bucket of test strings, a hash
of the whole window narrows it down, and the words themselves are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.words import hash_words, text_runs, windows, windows_at, word_bytes
from quire.session import materialize
from quire.sources.tables import read_table

ship_by_value(__name__)

#: Bytes of benchmark text that one pass over the documents searches for.
PART_BYTES = 32 << 20

FOUND_SCHEMA = "struct<n_words: bigint, hit: array<int>, items: array<string>>"
_FOLDED = word_bytes()
#: Words of a run that are searched side by side, each stretch with a place of its own.
_STRETCH = 256


def plain_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of a run in lower case with one blank after each, and where they start and end there."""
    new_ends = np.cumsum(ends - starts + 1) - 1
    text = np.zeros(int(new_ends[-1]) + 1 if len(new_ends) else 0, np.uint8)
    is_word = np.ones(len(text), bool)
    is_word[new_ends] = False
    folded = _FOLDED[data]
    text[is_word] = folded[folded != 0]
    text[new_ends] = 0x20
    return text.tobytes(), new_ends - (ends - starts), new_ends


class TestStrings:
    """The test strings of one length: shift table, suffix buckets and their places in a shared text.

    Each string takes some tens of bytes, whatever its length. ``keys`` holds the hash of the
    last block in its upper half and that of the whole string in the lower one, in order.
    """

    def __init__(self, size: int, hashes: np.ndarray, firsts: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 items: np.ndarray, text: bytes):
        """``firsts`` are the first words of the strings among all words, which the other arrays describe."""
        self.size, self.block, self.text = size, min(2, size), text
        last = size - self.block
        self.unused_bits = np.uint64(64 - min(26, max(16, len(firsts).bit_length() + 3)))
        self.shift = np.full(1 << (64 - int(self.unused_bits)), last + 1, np.uint8)
        for place in range(last + 1):
            self.shift[windows_at(hashes, firsts + place, self.block) >> self.unused_bits] = last - place
        keys = self.keys_at(hashes, firsts)
        order = np.argsort(keys, kind="stable")
        firsts, keys = firsts[order], keys[order]
        starts, ends = starts[firsts], ends[firsts + size - 1]
        new = np.ones(len(keys), bool)
        for k in np.flatnonzero(keys[1:] == keys[:-1]).tolist():
            new[k + 1] = text[starts[k]:ends[k]] != text[starts[k + 1]:ends[k + 1]]
        self.keys, self.starts, self.ends = keys[new], starts[new], ends[new]
        self.items = items[firsts]
        self.first_item = np.append(np.flatnonzero(new), len(new))

    def keys_at(self, hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        suffix = windows_at(hashes, firsts + self.size - self.block, self.block)
        return (suffix >> np.uint64(32) << np.uint64(32)) | (windows_at(hashes, firsts, self.size) >> np.uint64(32))

    def candidates(self, blocks: np.ndarray) -> np.ndarray:
        """First words of the windows whose last block may be that of a test string."""
        last = self.size - self.block
        at = np.arange(last, len(blocks), _STRETCH)
        until = np.minimum(at + _STRETCH, len(blocks))
        found = [np.zeros(0, np.int64)]
        while len(at):
            shift = self.shift[blocks[at] >> self.unused_bits]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, until = at[at < until], until[at < until]
        return np.concatenate(found) - last

    def matches(self, hashes: np.ndarray, firsts: np.ndarray, words: Callable[[], tuple[bytes, np.ndarray, np.ndarray]],
                ) -> tuple[np.ndarray, np.ndarray]:
        """Which windows are test strings: (first word, number of the string) of each."""
        keys = self.keys_at(hashes, firsts)
        low, high = np.searchsorted(self.keys, keys, side="left"), np.searchsorted(self.keys, keys, side="right")
        likely = np.flatnonzero(low < high)
        if not len(likely):
            return likely, likely
        text, starts, ends = words()
        found = [(first, k) for first, a, b in zip(firsts[likely].tolist(), low[likely].tolist(), high[likely].tolist())
                 for k in range(a, b) if text[starts[first]:ends[first + self.size - 1]] == self.text[self.starts[k]:self.ends[k]]]
        return tuple(np.array(found, np.int64).reshape(-1, 2).T)

    def items_of(self, rows: np.ndarray, strings: np.ndarray) -> np.ndarray:
        """(row, item) for every item that has one of the strings found in the rows."""
        rows, strings = np.unique(np.stack([rows, strings]), axis=1)
        counts = self.first_item[strings + 1] - self.first_item[strings]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.unique(np.stack([np.repeat(rows, counts), self.items[np.repeat(self.first_item[strings], counts) + within]]), axis=1)


def test_strings(items: pa.Array, texts: pa.Array, window: int) -> list[TestStrings]:
    """The windows of benchmark texts by their number of words; ``items`` are numbers, or -1 for none."""
    parts, firsts = defaultdict(list), defaultdict(list)
    items = np.asarray(items)
    row = words = chars = 0
    for data, offsets in text_runs(texts):
        hashes, starts, ends, first_word = hash_words(data, offsets)
        text, starts, ends = plain_words(data, starts, ends)
        counts = np.diff(first_word)
        sizes = np.repeat(np.minimum(counts, window), counts)
        fits = np.arange(len(hashes)) + sizes <= np.repeat(first_word[1:], counts)
        for size in np.unique(sizes).tolist():
            firsts[size].append(words + np.flatnonzero(fits & (sizes == size)))
        for name, part in (("hashes", hashes), ("starts", starts + chars), ("ends", ends + chars), ("text", text),
                           ("items", np.repeat(items[row:row + len(counts)], counts))):
            parts[name].append(part)
        row, words, chars = row + len(counts), words + len(hashes), chars + len(text)
    if not words:
        return []
    text = b"".join(parts.pop("text"))
    columns = {name: np.concatenate(parts.pop(name)) for name in list(parts)}
    return [TestStrings(size, firsts=np.concatenate(firsts[size]), text=text, **columns) for size in sorted(firsts)]


def lists(rows: np.ndarray, values: pa.Array, count: int) -> pa.Array:
    """One list for each of ``count`` rows from values in the order of their rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), values)


def occurrences(groups: list[TestStrings], names: pa.Array):
    """A column function: words, words within occurrences (by position) and names of the items found in a text."""
    @F.arrow_udf(FOUND_SCHEMA)
    def found_in(texts: pa.Array) -> pa.Array:
        done = []
        for data, offsets in text_runs(texts):
            hashes, starts, ends, first_word = hash_words(data, offsets)
            blocks = {size: windows(hashes, size) for size in {group.block for group in groups}}
            made = []

            def words() -> tuple[bytes, np.ndarray, np.ndarray]:
                if not made:
                    made.append(plain_words(data, starts, ends))
                return made[0]

            change, named = np.zeros(len(hashes) + 1, np.int64), [np.zeros((2, 0), np.int64)]
            for group in groups:
                firsts = group.candidates(blocks[group.block])
                row = np.searchsorted(first_word, firsts, side="right") - 1
                firsts, strings = group.matches(hashes, firsts[firsts + group.size <= first_word[row + 1]], words)
                if len(firsts):
                    np.add.at(change, firsts, 1)
                    np.add.at(change, firsts + group.size, -1)
                    named.append(group.items_of(np.searchsorted(first_word, firsts, side="right") - 1, strings))
            hit = np.flatnonzero(np.cumsum(change[:-1]))
            row = np.searchsorted(first_word, hit, side="right") - 1
            item_rows, items = np.unique(np.concatenate(named, axis=1), axis=1)
            known = items >= 0
            count = len(first_word) - 1
            done.append(pa.StructArray.from_arrays([
                pa.array(np.diff(first_word), pa.int64()), lists(row, pa.array(hit - first_word[row], pa.int32()), count),
                lists(item_rows[known], names.take(pa.array(items[known])), count)], ["n_words", "hit", "items"]))
        return pa.concat_arrays(done) if done else pa.array([], FOUND_ARROW)
    return found_in


FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def benchmark_parts(benchmark: DataFrame, id_col: str, text_col: str, part_bytes: int) -> list[DataFrame]:
    """The benchmark in parts of about ``part_bytes`` of text, one for all benchmarks in common use."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // part_bytes) or 1
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) for part in range(parts)]


def search(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
           item_text: str = "text", window: int = 13, part_bytes: int = PART_BYTES) -> DataFrame:
    """Search all documents for the benchmark's test strings.

    Returns ``doc`` (the whole input row as a struct, so that no column names can clash),
    ``n_words``, ``n_hit`` (words inside any occurrence) and ``items`` (ids of items with an
    occurrence, sorted as strings). Null and empty texts have no words. Items without words are
    never found; the occurrences of an item without an id count, but it isn't listed. The
    benchmark is sent to all tasks in parts of bounded size, with a pass over the documents each.
    """
    found = docs.select(F.struct("*").alias("doc"), F.col(text_col).cast("string").alias("text"),
                        F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<int>").alias("hit"),
                        F.array().cast("array<string>").alias("items"))
    parts = benchmark_parts(benchmark, item_id, item_text, part_bytes)
    for number, part in enumerate(parts):
        rows = part.toArrow().combine_chunks()
        names = pc.unique(rows["item"].combine_chunks().cast(pa.string()).drop_null())
        items = pc.fill_null(pc.index_in(rows["item"].combine_chunks(), names), -1).cast(pa.int64())
        groups = test_strings(items, rows["text"].combine_chunks(), window)
        more = found.withColumn("found", occurrences(groups, names)("text"))
        found = more.select("doc", "text", F.col("found.n_words").alias("n_words"),
                            *((F.array_union(c, f"found.{c}") if number else F.col(f"found.{c}")).alias(c) for c in ("hit", "items")))
        if number + 1 < len(parts):
            found = materialize(found, "searched")
    return found.select("doc", "n_words", F.size("hit").cast("bigint").alias("n_hit"), F.array_sort("items").alias("items"))


def contaminated(n_words: Column, n_hit: Column) -> Column:
    """A twentieth or more of the document's words lie inside occurrences of test strings."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def contamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones (as a digest)."""
    found = search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"), "items")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that do not repeat benchmark items to a twentieth or more, with all columns."""
    found = search(docs, benchmark, text_col)
    return found.where(~contaminated(F.col("n_words"), F.col("n_hit"))).select("doc.*")
