"""Documents that share most of their five-word shingles: a chosen-path similarity join.

Every distinct set of shingles gets a sketch of min-hashes. A run starts with all sets in one
bucket; a bucket is split on a few sampled places of the sketch, so that sets with an equal
min-hash there stay together, and its parts are split again until they are small or so alike
that splitting gains nothing. Sets that end in one bucket are compared. A pair at the wanted
similarity is separated in a run with a known small chance. Sets in a bucket are compared by their
sketches first, which passes over a pair whose sketches agree much less than its sets do. The
number of runs and the least agreement are such that both together miss a pair with a chance of
``1 - recall`` at most.

What the runs find are candidate groups. Within those, every pair of sets is compared by its
exact Jaccard similarity, in blocks of bounded size, which also finds links that all runs missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.blocks import block_pairs, runs_of, spanning_labels
from quire.llm.components import connected_components
from quire.llm.words import hash_words, mix, text_runs, windows
from quire.session import materialize
from quire.sources.tables import read_table

ship_by_value(__name__)

#: Min-hashes in a sketch, and how many of them a bucket is split on.
PLACES, BRANCHES = 64, 2
#: A bucket of at most this many sets is compared; one whose sets agree this much as well.
SMALL_BUCKET, DENSE = 256, 1 / BRANCHES
#: A bucket that is still large after so many splits is compared in blocks.
MOST_SPLITS = 8
#: Rows of one block in comparisons within large groups.
BLOCK_ROWS = 1024

SETS_SCHEMA = "row bigint, id bigint, text_hash bigint, item bigint, sketch array<int>"


def search_effort(recall: float, similarity: float, splits: int = 3) -> tuple[int, int]:
    """How many runs to make, and in how many places the sketches of a pair have to agree at least.

    A pair at ``similarity`` is then missed with a chance of ``1 - recall`` at most, if its buckets
    split so often. Runs share one sketch, so a pair whose sketches agree less is separated more
    often in all of them.
    """
    if not 0 < recall < 1:
        raise ValueError(f"recall must be between 0 and 1, not {recall}")
    agreeing = np.arange(PLACES + 1)
    chance = np.array([math.comb(PLACES, k) * similarity ** k * (1 - similarity) ** (PLACES - k) for k in agreeing.tolist()])
    # Runs cost more than a lower agreement, so they get most of the allowance.
    least = max(1, int(np.searchsorted(np.cumsum(chance), (1 - recall) / 8, side="right")))
    separated = 1 - (1 - (1 - agreeing[least:] / PLACES) ** BRANCHES) ** splits
    runs = 1
    while chance[least:] @ separated ** runs > (1 - recall) * 7 / 8:
        runs += 1
    return runs, least


def sets_in(run: tuple[np.ndarray, np.ndarray], words: int) -> Iterator[np.ndarray]:
    """For each text of a run its set of shingles, as sorted 64-bit hashes.

    A text of fewer words is one shingle, and one without words has an empty set.
    """
    hashes, _, _, first = hash_words(*run)
    shingles = windows(hashes, words)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= words:
            yield np.unique(shingles[low:high - words + 1])
        else:
            yield windows(hashes[low:high], max(1, high - low))


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_hash, text) of each document."""
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def sketch_sets(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per document a hash of its set of shingles and the set's sketch; ``item`` is null without words.

    The sets themselves take more room than the texts, so they aren't kept.
    """
    seeds = np.random.default_rng(7).integers(1, 1 << 32, (2, PLACES), dtype=np.uint64).astype(np.uint32)
    factors, masks = seeds[0] | np.uint32(1), seeds[1]

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            for run in text_runs(batch.column(2)):
                sets = list(sets_in(run, words))
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                tokens = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                items, sketches = np.zeros(len(sets), np.uint64), np.zeros((len(sets), PLACES), np.uint32)
                short = (tokens >> np.uint64(32)).astype(np.uint32)
                if len(full):
                    items[full] = mix(np.add.reduceat(mix(tokens + np.uint64(1)), starts))
                    for k in range(PLACES):
                        sketches[full, k] = np.minimum.reduceat((short ^ masks[k]) * factors[k], starts)
                offsets = pa.array(np.arange(0, sketches.size + 1, PLACES, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(sets))), batch.column(0).slice(done, len(sets)), batch.column(1).slice(done, len(sets)),
                    pa.array(items.view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(offsets, pa.array(sketches.view(np.int32).ravel()))],
                    names=["row", "id", "text_hash", "item", "sketch"])
                done += len(sets)
                row += len(sets)

    return identified(docs, id_col, text_col).mapInArrow(sketched, SETS_SCHEMA)


def whole_sets(members: DataFrame, words: int) -> DataFrame:
    """The sets of shingles of (grp, item, n, copies, text), in place of the texts."""
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for run in text_runs(batch.column("text")) for s in sets_in(run, words)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.binary())], names=["grp", "item", "n", "copies", "shingles"])

    return members.select("grp", "item", "n", "copies", "text").mapInArrow(
        shingled, "grp bigint, item bigint, n bigint, copies bigint, shingles binary")


def sampled_places() -> Column:
    """The places of the sketch that a bucket is split on; the bucket's number alone decides."""
    first = F.pmod(F.xxhash64("bucket"), F.lit(PLACES))
    step = F.pmod(F.xxhash64("bucket", F.lit(1)), F.lit(PLACES // BRANCHES)) + 1
    return F.array(*(F.pmod(first + step * k, F.lit(PLACES)).cast("int") for k in range(BRANCHES)))


def split(rows: DataFrame, places: Column) -> DataFrame:
    """Send each (bucket, item, sketch) to a bucket for its min-hash at each of the given places."""
    value = F.get("sketch", F.col("place"))
    return (rows.select("bucket", "item", "sketch", F.explode(places).alias("place"))
            .select(F.xxhash64("bucket", "place", value).alias("bucket"), "item"))


def dense_buckets(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Of buckets (bucket, first, sketch) those whose sets mostly agree with the bucket's first one."""
    firsts = items.select(F.col("item").alias("first"), F.col("sketch").alias("model"))
    same = F.size(F.filter(F.zip_with("sketch", "model", lambda x, y: x == y), lambda equal: equal))
    return (rows.join(firsts, "first").groupBy("bucket").agg((F.avg(same) / PLACES).alias("agreement"))
            .where(F.col("agreement") >= DENSE).select("bucket"))


def candidate_buckets(items: DataFrame, runs: int) -> DataFrame:
    """Split the items (item, sketch), run by run, down to buckets to compare: (bucket, item, n)."""
    places = [[(run * BRANCHES + k) % PLACES for k in range(BRANCHES)] for run in range(runs)]
    run = F.posexplode(F.array(*(F.array(*map(F.lit, p)) for p in places))).alias("bucket", "places")
    rows = split(items.select("item", "sketch", run), F.col("places"))
    ready = []
    for depth in range(1, MOST_SPLITS + 1):
        rows = materialize(rows, "buckets") if depth > 1 else rows
        sizes = materialize(rows.groupBy("bucket").agg(
            F.count("*").alias("n"), F.min("item").alias("first"),
            F.bit_xor(F.xxhash64("item")).alias("members")).where("n > 1"), "bucket-sizes")
        large = sizes.where(F.col("n") > SMALL_BUCKET)
        done = sizes.where(F.col("n") <= SMALL_BUCKET)
        splitting = not large.isEmpty()
        if splitting:
            wide = materialize(rows.join(large, "bucket").join(items.select("item", "sketch"), "item"), "large-buckets")
            dense = materialize(dense_buckets(wide, items) if depth < MOST_SPLITS else large.select("bucket"), "dense-buckets")
            done = done.unionByName(large.join(dense, "bucket", "left_semi"))
        # Buckets of different runs often hold the same sets; one of them is enough.
        chosen = done.groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
        ready.append(materialize(rows.join(chosen, "bucket"), "ready-buckets"))
        if not splitting:
            break
        rows = split(wide.join(dense, "bucket", "left_anti"), sampled_places())
    found = ready[0]
    for more in ready[1:]:
        found = found.unionByName(more)
    return found.select("bucket", "item", "n")


def short_sketch() -> Column:
    """The sketch with 15 bits of each min-hash, half as much to shuffle.

    Equal min-hashes stay equal, so a comparison of short sketches passes over no further pair.
    """
    return F.transform("sketch", lambda h: h.bitwiseXOR(F.shiftright(h, 15)).bitwiseAND(F.lit(0x7FFF)).cast("smallint")).alias("sketch")


def compare_in_blocks(rows: DataFrame, value: str, alike, schema: str) -> DataFrame:
    """Compare all items of each group with ``alike``, a pair of blocks at a time.

    ``rows`` has (grp, item, n, copies) and the ``value`` that is compared. For each item and
    pair of blocks the result has the item's links there, counting copies, and ``low_item``, to
    which the block's links lead from it. Rows grow with the number of items, not of pairs.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, ["grp", "low", "high"]):
            item, first = np.unique(table["item"].to_numpy(), return_index=True)
            block = table["block"].to_numpy()[first]
            copies = table["copies"].to_numpy()[first]
            values = table[value].take(pa.array(first)).combine_chunks()
            low, high = table["low"][0].as_py(), table["high"][0].as_py()
            left = np.flatnonzero(block == low)
            right = np.flatnonzero(block == high)
            a, b = alike(values, left, right)
            if low == high:
                once = a < b
                a, b = a[once], b[once]
            links = np.bincount(a, copies[b], len(item)) + np.bincount(b, copies[a], len(item))
            linked = np.flatnonzero(links)
            label = spanning_labels(a, b, len(item))
            yield pa.RecordBatch.from_arrays(
                [pa.array(item[linked]), pa.array(links[linked].astype(np.int64)), pa.array(item[label[linked]])],
                names=["item", "links", "low_item"])

    pairs = block_pairs(rows, "grp", F.col("item"), "n", BLOCK_ROWS)
    spread = pairs.repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high")
    return spread.select("grp", "low", "high", "block", "item", "copies", value).mapInArrow(compared, schema)


LINKS_SCHEMA = "item bigint, links bigint, low_item bigint"


def sketch_matches(least: int):
    """Pairs whose sketches agree in at least so many places."""
    def alike(sketches: pa.ListArray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.asarray(sketches.flatten()).reshape(-1, PLACES)
        a, b = rows[left], rows[right]
        if len(a) * len(b) <= 4096:
            same = (a[:, None, :] == b[None, :, :]).sum(2)
        else:
            same = np.zeros((len(a), len(b)), np.uint8)
            for k in range(PLACES):
                same += a[:, k, None] == b[None, :, k]
        i, j = np.nonzero(same >= least)
        return left[i], right[j]
    return alike


def set_matches(similarity: float):
    """Pairs whose sets have at least this Jaccard similarity."""
    def alike(sets: pa.Array, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets]
        sizes = np.array([len(t) for t in tokens])
        owner = np.repeat(np.arange(len(tokens)), sizes)
        _, column, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        shared = count > 1  # a shingle of a single set adds to no intersection
        owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        common = np.zeros((len(left), len(right)), np.float32)
        width = 4096
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for start in range(0, int(shared.sum()), width):
            low, high = np.searchsorted(column, (start, start + width))
            member = np.zeros((len(tokens), min(width, int(shared.sum()) - start)), np.float32)
            member[owner[low:high], column[low:high] - start] = 1
            common += member[left] @ member[right].T
        both = sizes[left][:, None] + sizes[right][None, :]
        i, j = np.nonzero(common.astype(np.float64) >= similarity * (both - common) - 1e-9)
        return left[i], right[j]
    return alike


def duplicate_classes(docs: DataFrame, id_col: str, text_col: str, words: int, similarity: float, recall: float) -> DataFrame:
    """The classes of ``near_duplicates`` with what tells their documents apart.

    Adds ``text_hash`` and ``first``: whether the document has its class's smallest id and, among
    texts that share this id, the smallest hash. ``first`` is null for texts without words.
    """
    sets = materialize(sketch_sets(docs, id_col, text_col, words), "sketches")
    reps = sets.where("item IS NOT NULL").groupBy("item").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    items = materialize(sets.select("row", "id", "text_hash", "sketch").join(reps, "row"), "items")

    runs, least = search_effort(recall, similarity)
    buckets = candidate_buckets(items, runs).withColumnRenamed("bucket", "grp")
    sketched = buckets.join(items.select("item", short_sketch(), "copies"), "item")
    near = compare_in_blocks(sketched, "sketch", sketch_matches(least), LINKS_SCHEMA)
    groups = materialize(connected_components(near.select(F.col("item").alias("a"), F.col("low_item").alias("b"))), "groups")

    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("n")), "component")
    members = sized.select(F.col("component").alias("grp"), F.col("node").alias("item"), "n").join(
        items.select("item", F.col("id").alias("item_id"), F.col("text_hash").alias("item_hash"), "copies"), "item")
    texts = identified(docs, id_col, text_col)
    found = texts.join(members, (F.col("text_hash") == F.col("item_hash")) & F.col("id").eqNullSafe(F.col("item_id")))
    links = materialize(compare_in_blocks(whole_sets(found, words), "shingles", set_matches(similarity), LINKS_SCHEMA), "set-links")
    joined = connected_components(links.select(F.col("item").alias("a"), F.col("low_item").alias("b")))

    linked = links.groupBy("item").agg(F.sum("links").alias("links")).join(
        joined.withColumnRenamed("node", "item"), "item")
    classes = materialize(reps.select("item", "copies").join(linked, "item", "left").select(
        "item", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "item").alias("component")), "classes")
    placed = sets.select("id", "text_hash", "item").join(classes, "item", "left")
    order = F.struct(F.col("id").isNull().alias("unknown"), "id", "text_hash")
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("class_id"), F.min(order).alias("least"))
    return placed.join(smallest, "component", "left").select(
        "id", "text_hash", F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("component").isNotNull(), order.eqNullSafe(F.col("least"))).alias("first"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8, recall: float = 0.99999) -> DataFrame:
    """Group documents whose shingle sets have at least the given Jaccard similarity.

    Returns one row per document: ``id``, ``class_id`` (the smallest id that links lead to, its
    own included) and ``n_links`` (other documents linked with it directly, copies included).
    Words are compared without case and punctuation. A text of fewer than ``words`` words is a
    single shingle, so it links with its exact copies only. Empty and null texts link with
    nothing. Rows that repeat an id, or have none, are documents of their own; a class without
    any id has a null ``class_id``.
    """
    return duplicate_classes(docs, id_col, text_col, words, similarity, recall).select("id", "class_id", "n_links")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     similarity: float = 0.8, recall: float = 0.99999) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all columns.

    Of documents with the same id each is judged by its own text, and of rows that repeat both id
    and text one stays. A row without an id stays only if none of its group has one. Texts
    without words all stay.
    """
    found = duplicate_classes(docs, id_col, text_col, words, similarity, recall)
    found = materialize(found.where("first IS NOT NULL").select("id", "text_hash", "first"), "judged-documents")
    dropped = found.where("NOT first").select("id", "text_hash").distinct()
    repeated = materialize(found.where("first").groupBy("id", "text_hash").count().where("count > 1"), "repeated-documents")

    def same(other: DataFrame) -> Column:
        return (F.xxhash64(docs[text_col].cast("string")) == other["text_hash"]) & docs[id_col].cast("bigint").eqNullSafe(other["id"])

    kept = docs.join(dropped, same(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, same(repeated), "left_anti").unionByName(once)
