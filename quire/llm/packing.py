"""Documents packed into training sequences of several permitted lengths.

Best-fit decreasing with bins of variable capacity: the longest piece left opens a sequence, and
each permitted length is tried on what is left, taking the longest piece that still fits again
and again. The length that costs least for each character it carries is opened with those
pieces, and shrinks to the shortest permitted length that holds them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.shipping import ship_by_value
from quire.sources.tables import read_table

ship_by_value(__name__)

#: Permitted sequence lengths in characters, the end marks of documents included.
CAPACITIES = (2048, 4096, 8192, 16384)
#: Characters of text that are packed together.
WINDOW_CHARS = 16 << 20
#: Characters that a piece counts for beyond its own, so that windows of very short texts stay small too.
PIECE_CHARS = 64
#: Ends each piece of a document within a sequence.
END = "\n"

PACKED_SCHEMA = """sequence_id bigint, capacity int, used int,
    pieces array<struct<doc_id: bigint, start: bigint, length: int, at: int>>, text string"""


def training_cost(length: int) -> float:
    """Relative cost of one sequence: a fixed part, one by length and one for attention."""
    return 256 + length + length * length / 32768


def filled(lengths: list[int], space: int) -> list[int]:
    """Places of the pieces that fill ``space``, from the longest one that fits downwards.

    ``lengths`` ascend; the places returned descend.
    """
    places, end = [], len(lengths)
    while end and lengths[0] <= space:
        end = bisect_right(lengths, space, 0, end) - 1
        if end < 0:
            break
        places.append(end)
        space -= lengths[end]
    return places


def best_fit(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES,
             cost: Callable[[int], float] = training_cost) -> list[tuple[int, list[int]]]:
    """Pack pieces of the given lengths: (capacity, places of its pieces in ``lengths``) per sequence.

    Lengths are positive and none exceeds the largest capacity. Equal lengths are taken in their order.
    """
    capacities = tuple(sorted(capacities))
    pieces = sorted(range(len(lengths)), key=lambda k: (lengths[k], -k))
    left = [lengths[k] for k in pieces]
    packed = []
    while left:
        choices = []
        for capacity in capacities[bisect_left(capacities, left[-1]):]:
            places = filled(left, capacity)
            used = sum(left[p] for p in places)
            shrunk = capacities[bisect_left(capacities, used)]
            choices.append((cost(shrunk) / used, shrunk, places))
        _, capacity, places = min(choices)
        packed.append((capacity, [pieces[p] for p in places]))
        for place in places:
            del left[place], pieces[place]
    return packed


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacities: tuple[int, ...] = CAPACITIES,
         cost: Callable[[int], float] = training_cost, window_chars: int = WINDOW_CHARS) -> DataFrame:
    """Pack whole documents into sequences; no text is dropped or repeated.

    Each row is a sequence: its id, permitted length, used length, text, and for each piece the
    document, where the piece starts in it, its length, and where it begins in the sequence. A
    document is cut only where it's longer than the largest permitted length. Empty and null
    texts take up an end mark alone. Rows that repeat are packed as often as they occur.

    Every task packs what it reads, about ``window_chars`` at a time, so nothing is shuffled and
    memory stays bounded; with thousands of documents in a window, little room is lost.
    """
    largest = max(capacities) - len(END)

    def packed(window: list[tuple[int | None, str, int]], first: int) -> pa.RecordBatch:
        rows = []
        for capacity, places in best_fit([len(text) + len(END) for _, text, _ in window], capacities, cost):
            at, pieces, texts = 0, [], []
            for place in places:
                doc_id, text, start = window[place]
                pieces.append({"doc_id": doc_id, "start": start, "length": len(text), "at": at})
                texts += [text, END]
                at += len(text) + len(END)
            rows.append({"sequence_id": first + len(rows), "capacity": capacity, "used": at, "pieces": pieces, "text": "".join(texts)})
        return pa.RecordBatch.from_pylist(rows, PACKED_ARROW)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        window, chars = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                for start in range(0, max(1, len(text)), largest):
                    window.append((doc_id, text[start:start + largest], start))
                chars += len(text) + PIECE_CHARS
                if chars >= window_chars:
                    yield (done := packed(window, number))
                    number += done.num_rows
                    window, chars = [], 0
        if window:
            yield packed(window, number)

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(pack_partition, PACKED_SCHEMA)


PACKED_ARROW = pa.schema([
    ("sequence_id", pa.int64()), ("capacity", pa.int32()), ("used", pa.int32()),
    ("pieces", pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("at", pa.int32())]))),
    ("text", pa.string())])


def packing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack(read_table(spark, tables_dir, "documents"))
