"""Near-duplicate vectors: an exact metric range join over pivot cells.

On unit vectors a least cosine is a largest distance. Every vector belongs to the cell of its
nearest pivot. A neighbour within that distance may lie in another cell only if the boundary to
that cell is near enough, which the distances to the pivots tell by the triangle inequality.
Cells are stored as blocks of bounded size. Each task reads the pairs of blocks that it compares
from there, so no vector is stored once more for a cell that it may have neighbours in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import FloatType

from quire.functions.shipping import ship_by_value
from quire.llm.blocks import runs_of, spanning_labels
from quire.llm.components import connected_components
from quire.session import materialize
from quire.sources.tables import read_table

ship_by_value(__name__)

#: Vectors that a cell should hold, pivots at most, and rows and bytes of a cell's block.
CELL_ROWS, MOST_PIVOTS, BLOCK_ROWS, BLOCK_BYTES = 8192, 1024, 16384, 8 << 20
#: Rows and columns of the products that are computed at once.
STRIP, TILE = 256, 2048

BLOCKS_SCHEMA = "block bigint, cell int, reach array<int>, vecs binary, copies binary, ends binary, vectors binary"
LINKS_SCHEMA = "vec bigint, links bigint, low_vec bigint"


def identified(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vec, vector) of each row; ``vec`` is a 64-bit hash of the vector's direction, ``vector`` its components as bytes.

    Both are null where the vector is null, empty or zero or holds a null or non-finite component.
    """
    single = isinstance(vectors.schema[vector_col].dataType.elementType, FloatType)
    kind = np.float32 if single else np.float64

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = lists.flatten().cast(pa.from_numpy_dtype(kind)).fill_null(math.nan).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            largest = np.zeros(len(sizes))
            largest[sizes > 0] = np.maximum.reduceat(np.abs(values), (ends - sizes)[sizes > 0]) if len(values) else 0
            usable = np.isfinite(largest) & (largest > 0)
            scaled = (values / np.repeat(np.where(usable, largest, 1), sizes)).tobytes()
            stored = values.tobytes()
            spans = [(end - size, end) if good else None for size, end, good in zip(sizes.tolist(), ends.tolist(), usable.tolist())]
            vecs = [s and int.from_bytes(blake2b(scaled[s[0] * 8:s[1] * 8], digest_size=8).digest(), "little", signed=True) for s in spans]
            width = values.itemsize
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(vecs, pa.int64()), pa.array([s and stored[s[0] * width:s[1] * width] for s in spans], pa.binary())],
                names=["id", "vec", "vector"])

    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"))
    return rows.mapInArrow(hashed, "id bigint, vec bigint, vector binary")


def unit_rows(data: bytes, ends: np.ndarray, width: int, kind: type) -> np.ndarray:
    """Vectors of length one in double precision, filled up with zeros to ``width`` components.

    ``data`` has the components of all vectors, and ``ends`` says where each one ends in it.
    """
    values = np.frombuffer(data, kind)
    sizes = np.diff(ends, prepend=0)
    if (sizes == width).all():
        out = values.reshape(-1, width).astype(np.float64)
    else:
        out = np.zeros((len(ends), width))
        out[np.arange(width)[None, :] < sizes[:, None]] = values
    out /= np.abs(out).max(1, initial=0)[:, None]
    return out / np.sqrt(np.einsum("ij,ij->i", out, out))[:, None]


def packed(vectors: pa.Array, kind: type) -> tuple[bytes, np.ndarray]:
    """The bytes of all vectors in a row, and where each one ends, counted in components."""
    parts = vectors.to_pylist()
    return b"".join(parts), np.cumsum([len(p) for p in parts], dtype=np.int64) // np.dtype(kind).itemsize


class Cells:
    """The pivots and which of their cells may hold neighbours of a vector."""

    def __init__(self, pivots: np.ndarray, radius: float):
        self.pivots, self.radius = pivots, radius
        self.apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))

    def own(self, units: np.ndarray) -> np.ndarray:
        return (units @ self.pivots.T).argmax(1)

    def reached(self, units: np.ndarray, own: int, others: np.ndarray) -> np.ndarray:
        """For vectors of the cell ``own`` and each other cell, whether a neighbour may lie there.

        If a neighbour z of x lies nearer to pivot q than to x's own pivot p, then x is at most
        ``radius`` from the plane between p and q, that is, d(x,q)**2 - d(x,p)**2 <= 2 radius d(p,q).
        """
        margin = 2 * ((units @ self.pivots[own])[:, None] - units @ self.pivots[others].T)
        return margin <= 2 * self.radius * self.apart[own, others] + 1e-9


def to_blocks(rows: DataFrame, cells: Cells, kind: type, block_rows: int) -> DataFrame:
    """Store the distinct vectors of each cell in blocks, one to a row, with the later cells they may have neighbours in."""
    width = cells.pivots.shape[1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vec, first, copies = np.unique(batch.column(0).to_numpy(), return_index=True, return_counts=True)
                kept = batch.column(1).take(pa.array(first))
                own = np.concatenate([cells.own(unit_rows(*packed(kept.slice(k, STRIP), kind), width, kind)) for k in range(0, len(kept), STRIP)])
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(vec), pa.array(copies), kept], names=["cell", "vec", "copies", "vector"])

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, ["cell", "slot"]):
            cell, slot = table["cell"][0].as_py(), table["slot"][0].as_py()
            vec, first, same = np.unique(table["vec"].to_numpy(), return_index=True, return_inverse=True)
            copies = np.bincount(same, table["copies"].to_numpy()).astype(np.int64)
            data, ends = packed(table["vector"].take(pa.array(first)), kind)
            later = np.arange(cell + 1, len(cells.pivots))
            reach = later[cells.reached(unit_rows(data, ends, width, kind), cell, later).any(0)]
            yield pa.RecordBatch.from_pylist([{"block": cell << 32 | slot, "cell": cell, "reach": reach.tolist(), "vecs": vec.tobytes(),
                                               "copies": copies.tobytes(), "ends": ends.tobytes(), "vectors": data}], BLOCKS_ARROW)

    found = rows.where("vec IS NOT NULL").select("vec", "vector").mapInArrow(placed, "cell int, vec bigint, copies bigint, vector binary")
    sizes = found.groupBy("cell").agg(F.approx_count_distinct("vec").alias("n")).collect()  # a row for each pivot
    slots = [1] * len(cells.pivots)
    for row in sizes:
        slots[row.cell] = math.ceil(row.n / block_rows)
    slot = F.pmod(F.xxhash64("vec"), F.get(F.array(*map(F.lit, slots)), F.col("cell"))).cast("int")
    spread = found.withColumn("slot", slot).repartition("cell", "slot").sortWithinPartitions("cell", "slot")
    return spread.select("cell", "slot", "vec", "copies", "vector").mapInArrow(stored, BLOCKS_SCHEMA)


BLOCKS_ARROW = pa.schema([("block", pa.int64()), ("cell", pa.int32()), ("reach", pa.list_(pa.int32())), ("vecs", pa.binary()),
                          ("copies", pa.binary()), ("ends", pa.binary()), ("vectors", pa.binary())])


def shortened(units: np.ndarray) -> np.ndarray:
    """The first half of the components and the length of the rest, in single precision.

    By the Cauchy-Schwarz inequality the product of two such rows is no less than that of the vectors.
    """
    half = (units.shape[1] + 1) // 2
    rest = units[:, half:]
    return np.column_stack([units[:, :half], np.sqrt(np.einsum("ij,ij->i", rest, rest))]).astype(np.float32)


def linked_rows(left: np.ndarray, right: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with at least the given cosine, a tile of the products at a time.

    Shortened vectors sort out most of the far pairs. Where they don't, whole vectors in single
    precision do. What is left is decided in double precision.
    """
    least = np.float32(cosine - 1e-4)
    rows, columns = shortened(left), shortened(right)
    for first in range(0, len(right), TILE):
        few = np.ascontiguousarray(columns[first:first + TILE].T)
        for start in range(0, len(left), STRIP):
            near = rows[start:start + STRIP] @ few >= least
            if np.count_nonzero(near) * 256 > near.size:
                near = left[start:start + STRIP].astype(np.float32) @ right[first:first + TILE].astype(np.float32).T >= least
            found = np.flatnonzero(near)
            for k in range(0, len(found), 1 << 16):
                a, b = np.divmod(found[k:k + (1 << 16)], near.shape[1])
                exact = np.einsum("ij,ij->i", left[a + start], right[b + first]) >= cosine
                if exact.any():
                    yield a[exact] + start, b[exact] + first


def join_blocks(blocks: DataFrame, cells: Cells, kind: type, cosine: float) -> DataFrame:
    """Compare the vectors of all pairs of blocks that may hold neighbours, and those within each block.

    Returns for each vector and pair of blocks the number of its links there, counting copies,
    and one vector that they lead to. Rows grow with the vectors, not with the pairs.
    """
    width = cells.pivots.shape[1]

    def side(row: dict, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vec, copies, ends = (np.frombuffer(row[c], np.int64) for c in ("vecs", "copies", "ends"))
        units = unit_rows(row["vectors"], ends, width, kind)
        if row["cell"] != other:
            near = cells.reached(units, row["cell"], np.array([other]))[:, 0]
            vec, copies, units = vec[near], copies[near], units[near]
        return vec, copies, units

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                low, high = (batch.column(c)[k].as_py() for c in (0, 1))
                within = low["block"] == high["block"]
                vec, copies, left = side(low, high["cell"])
                right, start = left, 0
                if not within:
                    more, more_copies, right = side(high, low["cell"])
                    start = len(vec)
                    vec, copies = np.concatenate([vec, more]), np.concatenate([copies, more_copies])
                links, edges = np.zeros(len(vec), np.int64), []
                for a, b in linked_rows(left, right, cosine):
                    b = b + start
                    if within:
                        a, b = a[a < b], b[a < b]
                    links += np.bincount(a, copies[b], len(vec)).astype(np.int64)
                    links += np.bincount(b, copies[a], len(vec)).astype(np.int64)
                    label = spanning_labels(a, b, len(vec))
                    moved = np.flatnonzero(label != np.arange(len(vec)))
                    edges.append((moved, label[moved]))
                linked = np.flatnonzero(links)
                if len(linked):
                    label = spanning_labels(*map(np.concatenate, zip(*edges)), len(vec))
                    yield pa.RecordBatch.from_arrays([pa.array(vec[linked]), pa.array(links[linked]), pa.array(vec[label[linked]])],
                                                     names=["vec", "links", "low_vec"])

    low, high = (blocks.select(F.struct("*").alias(name)) for name in ("low", "high"))
    meet = (F.col("low.block") <= F.col("high.block")) & (
        (F.col("low.cell") == F.col("high.cell")) | F.array_contains("low.reach", F.col("high.cell")))
    # Every task reads its two shares of the blocks again instead of getting them by a shuffle.
    return low.hint("shuffle_replicate_nl").join(high, meet).mapInArrow(joined, LINKS_SCHEMA)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Link all vectors with at least the given cosine, in double precision.

    Returns one row per vector: ``id``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (the smallest id that links lead to, its own included). Vectors that are
    null, empty or zero or hold null or non-finite components link with nothing. A shorter vector
    counts as filled up with zeros. Rows that repeat an id, or have none, are vectors of their
    own; a component without any id has a null ``component_id``. Equal vectors are compared once
    and counted as often as they occur.
    """
    rows = identified(vectors, id_col, vector_col)
    kind = np.float32 if isinstance(vectors.schema[vector_col].dataType.elementType, FloatType) else np.float64
    ids = materialize(rows.select("id", "vec"), "vector-ids")
    distinct = ids.where("vec IS NOT NULL").groupBy("vec").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    count = distinct.count()
    width = max(1, vectors.agg(F.max(F.size(vector_col))).first()[0] or 1)
    wanted = min(MOST_PIVOTS, max(1, math.ceil(count / CELL_ROWS)))
    # As hashes are spread evenly, about eight times as many vectors as wanted lie below this one.
    bound = min(2**63 - 1, int(2**64 * 8 * wanted / max(1, count)) - 2**63)
    picked = (rows.where(F.col("vec") <= bound).groupBy("vec").agg(F.min("vector").alias("vector"))
              .orderBy("vec").limit(wanted).select("vector").collect())
    pivots = [bytes(r.vector) for r in picked] or [np.ones(1, kind).tobytes()]
    cells = Cells(unit_rows(*packed(pa.array(pivots, pa.binary()), kind), width, kind), math.sqrt(2 - 2 * cosine))

    block_rows = max(1, min(BLOCK_ROWS, BLOCK_BYTES // (width * np.dtype(kind).itemsize)))
    blocks = materialize(to_blocks(rows, cells, kind, block_rows), "vector-blocks")
    links = materialize(join_blocks(blocks, cells, kind, cosine), "vector-links")
    counted = links.groupBy("vec").agg(F.sum("links").alias("links"))
    joined = connected_components(links.select(F.col("vec").alias("a"), F.col("low_vec").alias("b"))).withColumnRenamed("node", "vec")
    classes = distinct.join(counted, "vec", "left").join(joined, "vec", "left").select(
        "vec", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component"))
    classes = materialize(classes, "vector-classes")
    smallest = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = classes.join(smallest, "component").select("vec", "n_links", "component_id")
    return ids.join(classes, "vec", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def near_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings: cosine 0.9 or more; one of each class is kept."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
