"""Balanced shards that keep linked documents together, by label propagation with quotas.

Documents are linked through groups: all members of a group are each other's neighbours. Each
round counts every group's members by shard, lets every document choose the shard that holds
most of its neighbours, and lets as many move as the shards' capacities allow. Links are never
listed pair by pair, so a group may hold any share of the documents. Everything is made of
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.operators.keyed import global_positions
from quire.session import materialize
from quire.sources.tables import read_table

SHARDS, ROUNDS = 8, 8
#: How far a shard may exceed the mean between rounds; the result itself is even.
SLACK = 0.02
#: Members of a group that want to move together do so in parts of this share of a shard at most.
PART = 0.05


def move_shares(wanted: dict[tuple[int, int], int], sizes: list[int], slack: float = SLACK) -> list[list[float]]:
    """The share of documents that may move, by present and chosen shard.

    Shards exchange documents one for one; beyond that each takes what its capacity leaves free,
    in proportion to what the others would send.
    """
    shards = range(len(sizes))
    capacity = sum(sizes) / len(sizes) * (1 + slack)
    swapped = {(a, b): min(n, wanted.get((b, a), 0)) for (a, b), n in wanted.items()}
    shares = [[0.0] * len(sizes) for _ in shards]
    for b in shards:
        rest = {a: wanted.get((a, b), 0) - swapped.get((a, b), 0) for a in shards}
        free = min(1.0, max(0.0, capacity - sizes[b]) / max(1, sum(rest.values())))
        for a in shards:
            if wanted.get((a, b)):
                shares[a][b] = (swapped[a, b] + rest[a] * free) / wanted[a, b]
    return shares


def propagate(members: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Choose a shard for every id in ``members`` (id, grp); returns (id, shard).

    An id may be in several groups. Only counts by pairs of shards reach the driver.
    """
    placed = members.select("id").distinct().withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    placed = materialize(placed, "placed")
    for number in range(rounds):
        now = members.join(placed, "id")
        counts = now.groupBy("grp").agg(*(F.count_if(F.col("shard") == s).alias(f"in_{s}") for s in range(shards)))
        # Ties go to a shard that the group's hash picks, so that the members agree on one.
        turn = F.pmod(F.xxhash64(F.min("grp")), F.lit(shards))
        best = F.greatest(*(F.struct(F.sum(f"in_{s}").alias("neighbours"), F.pmod(turn + s, F.lit(shards)).alias("turn"),
                                     F.lit(s).alias("shard")) for s in range(shards)))
        choice = materialize(now.join(counts.withColumn("n", sum(F.col(f"in_{s}") for s in range(shards))), "grp").groupBy("id", "shard").agg(
            best["shard"].alias("to"), F.min("grp").alias("grp"), F.max("n").alias("n")), "choices")
        flows = {(r["shard"], r["to"]): r["count"] for r in choice.groupBy("shard", "to").count().collect()}
        sizes = [sum(n for (a, _), n in flows.items() if a == s) for s in range(shards)]
        wanted = {(a, b): n for (a, b), n in flows.items() if a != b}
        if not wanted:
            break
        shares = move_shares(wanted, sizes)
        share = F.get(F.array(*(F.lit(x) for row in shares for x in row)), F.col("shard") * shards + F.col("to"))
        part = max(1.0, PART * sum(sizes) / shards)
        parts = F.ceil(F.col("n") / part)
        if number == rounds - 1:
            # Small groups that full shards kept apart come together; the even cut that follows levels the shards.
            share = F.when(F.col("n") <= part, 1.0).otherwise(share)
        draw = F.pmod(F.xxhash64("grp", F.pmod(F.xxhash64("id"), parts), F.lit(number)), F.lit(1 << 20)) / float(1 << 20)
        placed = materialize(choice.select("id", F.when(draw < share, F.col("to")).otherwise(F.col("shard")).alias("shard")), "placed")
    return placed


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS,
                    rounds: int = ROUNDS) -> DataFrame:
    """Put documents into shards with counts at most one apart, equal texts together where they fit.

    Returns ``id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and ``slot`` (the
    place in the shard, from 0 without gaps). Null texts count as empty. Rows that repeat an id
    each take a slot of their own; rows with a null id do as well, without being kept together.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("grp")), "shard-rows")
    groups = rows.where("id IS NOT NULL").groupBy("grp").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(rows.join(groups, "grp").select("id", "grp"), "members")
    placed = propagate(members, shards, rounds)
    first = F.coalesce("shard", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(shards)).cast("int"))
    ordered = rows.join(placed, "id", "left").withColumn("shard", first)
    # Cutting the ordered rows into equal parts moves only what a shard has beyond its share.
    numbered = global_positions(ordered, ["shard", "grp", "id"], "position")
    total = rows.count()
    shard = F.expr(f"(position - 1) * {shards} div {max(1, total)}")
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return numbered.withColumn("shard", shard.cast("int")).select(
        "id", "size", "text_crc32", "shard", (F.col("position") - 1 - start).cast("bigint").alias("slot"))


def sharding_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal counts."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
