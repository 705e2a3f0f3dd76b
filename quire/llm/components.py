"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.blocks import spanning_labels
from quire.session import materialize

ship_by_value(__name__)

#: Up to so many links, 16 MB, are followed to their end in one task.
TASK_LINKS = 1 << 20


def moves_to_smallest(edges: DataFrame) -> DataFrame:
    """(node, place): for each node of a few links (a, b) the smallest node that they lead to, found in one task."""
    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [np.stack([batch.column(k).to_numpy() for k in (0, 1)]) for batch in batches]
        if ends:
            nodes, at = np.unique(np.concatenate(ends, 1), return_inverse=True)
            low, high = at.reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[spanning_labels(low, high, len(nodes))])], names=["node", "place"])

    return edges.select("a", "b").coalesce(1).mapInArrow(followed, "node bigint, place bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b); both are bigint.

    ``component`` is the smallest node that links lead to, the node itself included. In each
    round every node moves to the neighbour whose hash is smallest, and links between the places
    reached make up the next round's smaller table, so the number of rounds grows with the
    logarithm of the links. Once no more than ``TASK_LINKS`` are left, a last round takes every
    node to its end. Links with a null end are ignored; an empty table gives an empty result. Each
    round is written to the checkpoint folder, so a lost executor costs nothing but its own tasks.
    """
    links = links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a IS NOT NULL AND b IS NOT NULL")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = materialize(links.where("a <> b").distinct(), "links")
    steps = []
    while (left := edges.count()) > TASK_LINKS:
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), F.col(c)).alias("rank"), F.col(c).alias("node"))
        ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.least(rank("a"), rank("b")).alias("to")),
                                 F.struct(F.col("b").alias("node"), F.least(rank("a"), rank("b")).alias("to"))))
        moves = (edges.select(ends.alias("e")).groupBy("e.node").agg(F.min("e.to").alias("to"))
                 .select("node", F.col("to.node").alias("place")))
        moves = materialize(moves, "moves")
        steps.append(moves)
        edges = (edges.join(moves.select(F.col("node").alias("a"), F.col("place").alias("pa")), "a")
                 .join(moves.select(F.col("node").alias("b"), F.col("place").alias("pb")), "b")
                 .where("pa <> pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
        edges = materialize(edges, "links")
    if left:
        steps.append(materialize(moves_to_smallest(edges), "moves"))
    placed = nodes.withColumn("place", F.col("node"))
    for moves in steps:
        placed = (placed.join(moves.select(F.col("node").alias("place"), F.col("place").alias("next")), "place", "left")
                  .select("node", F.coalesce("next", "place").alias("place")))
    if len(steps) == bool(left):  # no round but the last, which leads to the smallest nodes
        return placed.withColumnRenamed("place", "component")
    smallest = placed.groupBy("place").agg(F.min("node").alias("component"))
    return placed.join(smallest, "place").select("node", "component")
