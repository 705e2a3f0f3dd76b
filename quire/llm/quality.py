"""A text-quality classifier: subword embeddings averaged per document, with a softmax output.

Words, pairs of neighbouring words and character n-grams are hashed to rows of an embedding
table. A document's vector is the mean of its features' embeddings, and a softmax over two
classes gives its score. Embeddings and output weights are learned together by stochastic
gradient descent on a bounded sample of labelled documents. As all of it is linear up to the
softmax, the trained model is folded into one weight for each table row, and scoring a document
takes the mean of those weights over its features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.words import hash_words, text_runs, windows
from quire.sources.tables import read_table

ship_by_value(__name__)

#: Rows of the embedding table (a power of two) and the length of an embedding.
TABLE_BITS, WIDTH = 18, 8
#: Bytes in a character n-gram.
NGRAMS = (2, 4)
#: Labelled documents to learn from, at most, and passes over them.
SAMPLE_ROWS, EPOCHS = 8000, 6
#: A document below this score is rejected.
LEAST_SCORE = 0.3

#: Everything but white space and control characters belongs to words; case is kept.
_VISIBLE = np.where(np.arange(256) > 0x20, np.arange(256), 0).astype(np.uint8)


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each kind of feature in a run of texts: table rows, and where each text's begin and end."""
    shift = np.uint64(64 - TABLE_BITS)
    hashes, _, _, first = hash_words(data, offsets, _VISIBLE)
    pairs = windows(hashes, 2)
    pairs[hashes[:-1] == hashes[1:]] = 0  # all repeated words share one feature
    kinds = [((hashes >> shift).astype(np.uint32), first[:-1], first[1:]),
             ((pairs >> shift).astype(np.uint32), first[:-1], np.maximum(first[:-1], first[1:] - 1))]
    for size in NGRAMS:
        count = max(0, len(data) - size + 1)
        total = np.full(count, size, np.uint32)
        for k in range(size):
            total *= np.uint32(0x01000193)
            total ^= data[k:k + count]
        rows = (total * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)
        kinds.append((rows, offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - size + 1)))
    return kinds


def counted_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A single text's table rows with the share that each has in the document's mean."""
    kept, share = [], []
    for data, offsets in text_runs(pa.array([text], pa.string())):
        for rows, begin, end in features(data, offsets):
            found, count = np.unique(rows[begin[0]:end[0]], return_counts=True)
            kept.append(found)
            share.append(count / max(1, count.sum()))
    return np.concatenate(kept), np.concatenate(share).astype(np.float32) / len(kept)


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = 2.0, seed: int = 11) -> np.ndarray:
    """Learn embeddings and output weights; return each table row's part in the log-odds of label 1.

    The last entry is the bias. Without texts of both labels all weights are zero and the bias
    gives the share of label 1, or one half without any text.
    """
    size = 1 << TABLE_BITS
    ones = sum(labels)
    bias = np.log((ones + 1) / (len(labels) - ones + 1))
    if not 0 < ones < len(labels):
        return np.append(np.zeros(size), bias).astype(np.float32)
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / WIDTH, 1 / WIDTH, (size, WIDTH)).astype(np.float32)
    output = random.uniform(-1, 1, (WIDTH, 2)).astype(np.float32)
    offset = np.array([0, bias], np.float32)
    documents = [counted_features(t or "") for t in texts]
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for k in random.permutation(len(documents)).tolist():
            rows, share = documents[k]
            now = rate * (1 - done / steps)
            done += 1
            vector = share @ table[rows]
            odds = vector @ output + offset
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[k]] -= 1
            back = output @ error
            output -= 0.1 * now * np.outer(vector, error)
            offset -= 0.01 * now * error
            # rows are distinct within a kind of feature; equal rows of two kinds take one of the steps
            table[rows] -= now * len(rows) ** 0.5 * share[:, None] * back[None, :]
    weights = table @ (output[:, 1] - output[:, 0])
    return np.append(weights, offset[1] - offset[0]).astype(np.float32)


def score(model: np.ndarray) -> Callable[[Column], Column]:
    """A column function: the probability of label 1 for a whole text; null counts as empty."""
    weights, bias = model[:-1], float(model[-1])

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in text_runs(texts):
            odds = np.full(len(offsets) - 1, bias)
            kinds = features(data, offsets)
            for rows, begin, end in kinds:
                sums = np.zeros(len(rows) + 1)
                np.cumsum(weights[rows], dtype=np.float64, out=sums[1:])
                count = end - begin
                full = count > 0
                odds[full] += (sums[end[full]] - sums[begin[full]]) / count[full] / len(kinds)
            out.append(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))
    return scored


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit the model on at most ``sample_rows`` labelled documents (doc_id, text; doc_id, quality).

    The sample is taken by a hash of the id, so it's the same in every run. One task fits the model
    to it, and only the weights come to the driver. Rows without an id or
    label and held-out documents are passed over.
    """
    sample = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").where(~held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            labels += batch.column(1).to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([train(texts, labels).tobytes()], pa.binary())], names=["model"])

    ordered = rows.select("text", F.col("quality").cast("int"), "doc_id").repartition(1).sortWithinPartitions("doc_id", "quality", "text")
    fitted = ordered.select("text", "quality").mapInArrow(fit, "model binary").collect()
    return np.frombuffer(bytes(fitted[0].model), np.float32) if fitted else train([], [])


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality with a model learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def of_good_quality(docs: DataFrame, model: np.ndarray, text_col: str = "text") -> DataFrame:
    """The documents that the classifier doesn't reject, with all their columns."""
    return docs.where(score(model)(F.col(text_col).cast("string")) >= LEAST_SCORE)
