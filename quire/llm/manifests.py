"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Every row has a digest. Within each group of rows the digests, in order of the id, are hashed
together in runs of ``FANOUT``, and so are the results, until one digest is left: the group's. In
the same way the groups' digests lead to the root. What is stored is content-addressed: a record
gives for a digest the digests that it was made of.

A proof lists what has to be hashed together with a row's digest to come to the root. To find it,
requests descend from the root: the digits of a row's rank, to the base ``FANOUT``, say which child
to take at each level, and the children that aren't taken make up that level's part of the proof.
Requests for rows under the same digest descend as one until they part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.operators.keyed import global_positions
from quire.session import materialize
from quire.sources.tables import read_table

#: Digests that are hashed together.
FANOUT = 16


def digest(*values: Column) -> Column:
    """SHA-256 over the given values, each as its UTF-8 length, a colon and itself; '-' if it is null."""
    told = [F.coalesce(F.concat(F.octet_length(text := v.cast("string")).cast("string"), F.lit(":"), text), F.lit("-")) for v in values]
    return F.sha2(F.concat(*told), 256)


@dataclass(frozen=True)
class Tree:
    """Stored digests of one or many trees.

    ``records`` has (digest, children) for each level above the leaves, the lowest level first,
    and ``roots`` (tree, digest, height) for each tree.
    """
    records: list[DataFrame]
    roots: DataFrame


def levels(leaves: int) -> int:
    """How often runs have to be hashed until so many digests are one."""
    return sum(leaves > FANOUT ** k for k in range(16))


def height(leaves: Column) -> Column:
    """The same for a column of sizes."""
    return sum(((leaves > FANOUT ** k).cast("int") for k in range(15)), F.lit(0))


def build(leaves: DataFrame, most_leaves: int) -> Tree:
    """Hash (tree, rank, digest, height) up to one digest for each tree; ranks begin at 0.

    ``most_leaves`` is the number of leaves in the largest tree. Each level is written before the
    next is made of it, so a lost executor costs no more than its own tasks.
    """
    nodes, records, roots = leaves, [], leaves.where("height = 0")
    for level in range(1, levels(most_leaves) + 1):
        run = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children")
        nodes = (nodes.where(F.col("height") >= level).groupBy("tree", "height", F.expr(f"rank div {FANOUT}").alias("rank")).agg(run)
                 .withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        nodes = materialize(nodes, "manifest-level")
        records.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
        roots = roots.unionByName(nodes.where(F.col("height") == level).drop("children"))
    return Tree(records, roots.select("tree", "digest", "height"))


def descend(tree: Tree, start: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow requests (tree, rank, ...) from (tree, digest, height, path) down to the leaves.

    The result has the requests with ``path``: for each level from the root down the digests left
    and right of the one on the way to the leaf, joined together.
    """
    # Requests at each level: the nodes on the way to the leaves, each once.
    wanted = [requests]
    for _ in tree.records:
        wanted.append(wanted[-1].select("tree", F.expr(f"rank div {FANOUT}").alias("rank")).distinct())
    found = start.withColumn("rank", F.lit(0).cast("bigint"))
    for level in range(len(tree.records), 0, -1):
        # A tree that isn't so high waits at its root.
        sought = F.when(F.col("height") >= level, F.col("digest"))
        inner = (found.withColumn("sought", sought).join(tree.records[level - 1].withColumnRenamed("digest", "sought"), "sought", "left")
                 .withColumnRenamed("rank", "above").drop("sought"))
        digit = (F.col("rank") % FANOUT).cast("int")
        others = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
                          F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("right"))
        deeper = F.col("children").isNotNull()
        found = (wanted[level - 1].withColumn("above", F.expr(f"rank div {FANOUT}")).join(inner, ["tree", "above"])
                 .withColumn("path", F.when(deeper, F.concat("path", F.array(others))).otherwise(F.col("path")))
                 .withColumn("digest", F.when(deeper, F.get("children", digit)).otherwise(F.col("digest")))
                 .drop("above", "children"))
    return found if tree.records else requests.join(found, ["tree", "rank"])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def proofs(rows: DataFrame, id_col: str, group_col: str, leaf: Column, carry: dict[str, Column] | None = None) -> DataFrame:
    """Build the manifest of ``rows`` and prove every row: (id, leaf, subroot, root, proof).

    ``leaf`` gives a row's digest and ``carry`` further columns to keep. ``subroot`` is the digest
    of the row's group and ``proof`` has, from the row up to the root, each level's digests to the
    ``left`` and to the ``right``. Groups are ordered by their UTF-8 bytes, a null one first, and
    rows by id, null ones first, and then by digest, so repeated rows lead to the same root in any
    order. Of a text of any length only the digest is moved. An empty table gives an empty result.
    """
    carried = carry or {}
    digests = materialize(rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf.alias("digest"),
                                      F.struct(F.lit(0).alias("_"), *(c.alias(name) for name, c in carried.items())).alias("carried")), "digests")
    placed = global_positions(digests, [F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.asc("digest")], pos="place")
    groups = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    groups = materialize(global_positions(groups, [F.asc_nulls_first("group")], pos="tree").withColumn("height", height(F.col("size"))), "manifest-groups")
    most, count = groups.agg(F.max("size"), F.count("*")).first()
    leaves = placed.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("first")).alias("rank"), "digest", "height", "id", "carried")

    inner = build(leaves.select("tree", "rank", "digest", "height"), most or 0)
    subroots = materialize(inner.roots, "manifest-subroots").select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("rank"), "digest", F.lit(levels(count)).alias("height"), F.col("height").alias("below"))
    outer = build(subroots.drop("below"), count)

    nothing = F.array().cast("array<struct<left:string,right:string>>").alias("path")
    above = descend(outer, outer.roots.select("*", F.col("digest").alias("root"), nothing), subroots.select("tree", "rank", "below"))
    start = above.select((F.col("rank") + 1).alias("tree"), "digest", F.col("below").alias("height"), F.col("digest").alias("subroot"), "root", "path")
    found = descend(inner, start, leaves.select("tree", "rank", "id", "carried"))
    return found.select("id", F.col("digest").alias("leaf"), "subroot", "root", F.reverse("path").alias("proof"),
                        *(F.col("carried")[name].alias(name) for name in carried))


def manifest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document of the table, and show that a changed text is noticed.

    For a fifth of the documents the text is presented in lower case. Where that changes it, the
    proof leads to another root.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, digest(*fields, lower))
    proved = proofs(docs, "doc_id", "source", digest(*fields, F.col("text")), {"presented": changed})
    siblings = F.transform("proof", lambda level: F.concat(level["left"], level["right"]))
    folded = proved.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                           fold(F.coalesce("presented", "leaf"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
