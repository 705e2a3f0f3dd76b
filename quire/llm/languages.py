"""The language of a text, told by its words and, where those are unknown, by their letters.

Each language's words are counted on a bounded sample of labelled texts, and so are the runs of
one to four characters within them. A text is scored word by word: a known word counts with the
logarithm of its frequency in each language. An unknown one falls back to its character runs, the
longest that are known, so names, new words and languages without spaces can still be told.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.words import hash_words, mix, powers, text_runs
from quire.operators.keyed import top_k_per_group
from quire.session import materialize
from quire.sources.tables import read_table

ship_by_value(__name__)

#: Characters in the longest run that stands in for an unknown word. Size 0 means whole words.
LONGEST = 4
#: Texts to learn from for each language (about), and languages at most, the most frequent ones.
SAMPLE_TEXTS, MOST_LANGUAGES = 2000, 1000
#: Entries of the model at most; each language and size has the same share.
MODEL_ROWS = 1 << 20
#: What is returned for a text without letters.
UNKNOWN = "und"


@dataclass(frozen=True)
class Model:
    """For each known word or character run its languages, and how much more frequent it is there.

    ``keys`` are sorted hashes, and the entries of key k lie in ``borders[k]`` to ``borders[k + 1]``:
    a language and the logarithm of the frequency there over that of what was never seen, which is
    the same for all languages.
    """
    languages: list[str]
    keys: np.ndarray
    borders: np.ndarray
    language: np.ndarray
    gain: np.ndarray


class Letters:
    """The words of a run of texts, and hashes of the words and of the character runs in them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        _, self.starts, self.ends, first = hash_words(data, offsets, _BETWEEN_SPACES)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        self.down = powers(len(data) + 1)[1]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers(len(data) + 1)[0][:len(data)], dtype=np.uint64, out=self.sums[1:])
        leading = (data & 0xC0) != 0x80
        self.characters = np.append(np.flatnonzero(leading), len(data))
        self.number = np.cumsum(leading) - 1

    def hashed(self, begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin] + np.uint64(size))

    def words(self) -> np.ndarray:
        return self.hashed(self.starts, self.ends, 0)

    def runs(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` characters in the given words, and the word of each.

        Runs of two or more take in the space before and after the word.
        """
        around = int(size > 1)
        begin = self.number[self.starts[words]] - around
        count = np.maximum(0, self.number[self.ends[words] - 1] + 1 + around - begin - size + 1)
        place = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.hashed(self.characters[place], self.characters[place + size], size), np.repeat(np.arange(len(words)), count)


_BETWEEN_SPACES = np.where(np.arange(256) == 0x20, 0, np.arange(256)).astype(np.uint8)


def letter_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in lower case with nothing but letters and their marks, and spaces around each word."""
    words = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), r"[^\p{L}\p{M}]+", " ")
    edge = pa.scalar("", pa.large_string())
    return text_runs(pc.binary_join_element_wise(edge, words, edge, pa.scalar(" ", pa.large_string())))


def count_features(docs: DataFrame) -> DataFrame:
    """Count words and character runs in (lang, text): (lang, size, hash, n)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes, done = np.asarray(langs.indices), 0
            for data, offsets in letter_runs(batch.column(1)):
                letters = Letters(data, offsets)
                lang = codes[done + letters.text]
                done += len(offsets) - 1
                for size in range(LONGEST + 1):
                    hashes, word = (letters.words(), slice(None)) if not size else letters.runs(np.arange(len(lang)), size)
                    for code in np.unique(lang):
                        found, n = np.unique(hashes[lang[word] == code], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(langs.dictionary[int(code)], len(found)), pa.array(np.full(len(found), size, np.int32)),
                             pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "size", "hash", "n"])

    counts = docs.mapInArrow(counted, "lang string, size int, hash bigint, n bigint")
    return counts.groupBy("lang", "size", "hash").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Learn the languages of the given texts from about ``sample_texts`` of each.

    The sample is taken by a hash of the id, so it's the same in every run. Rows without an id,
    text or language are passed over, and rows that repeat are learned from each time.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    share = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).select("lang", (sample_texts / F.col("count")).alias("share"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", "text")
    counts = materialize(count_features(sample), "language-counts")
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total")).toArrow().to_pandas()
    languages = sorted(totals["lang"].unique())
    each = MODEL_ROWS // max(1, len(languages) * (LONGEST + 1))
    kept = top_k_per_group(counts, ["lang", "size"], [F.desc("n"), F.asc("hash")], each).select("lang", "size", "hash", "n").toArrow().to_pandas()

    number = {name: k for k, name in enumerate(languages)}
    # As if each language had a hundredth of the largest sample more, so that a few texts don't make words look frequent.
    totals["most"] = totals.groupby("size")["total"].transform("max")
    kept = kept.merge(totals, on=["lang", "size"])
    gain = np.log1p(kept["n"] * kept["most"] / (kept["total"] + 0.01 * kept["most"]))
    kept = kept.assign(gain=gain, hash=kept["hash"].to_numpy(np.int64).view(np.uint64)).sort_values(["hash", "lang"])
    keys, first = np.unique(kept["hash"].to_numpy(), return_index=True)
    return Model(languages, keys, np.append(first, len(kept)), kept["lang"].map(number).to_numpy(np.int64), kept["gain"].to_numpy(np.float64))


def evidence(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text of a run and each language the sum of its words' log frequencies, over those of unseen words."""
    letters, width = Letters(data, offsets), len(model.languages)
    total = np.zeros((len(offsets) - 1, width))

    def look_up(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(model.keys, hashes), len(model.keys) - 1)
        return at, model.keys[at] == hashes

    def add(at: np.ndarray, text: np.ndarray, weight: np.ndarray) -> None:
        count = model.borders[at + 1] - model.borders[at]
        entry = np.repeat(model.borders[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        cell = np.repeat(text, count) * width + model.language[entry]
        total.ravel()[:] += np.bincount(cell, model.gain[entry] * np.repeat(weight, count), total.size)

    at, known = look_up(letters.words())
    add(at[known], letters.text[known], np.ones(known.sum()))
    open_words = np.flatnonzero(~known)
    for size in range(LONGEST, 0, -1):
        hashes, word = letters.runs(open_words, size)
        at, known = look_up(hashes)
        at, word = at[known], word[known]
        count = np.bincount(word, minlength=len(open_words))
        add(at, letters.text[open_words[word]], 1 / count[word])
        open_words = open_words[count == 0]
    return total


def predict(model: Model) -> Callable[[Column], Column]:
    """A column function: the language of a whole text and how sure that is, as (lang, score).

    ``score`` is the language's share of the likelihood of all learned ones. Null texts, texts
    without a letter, and all texts if nothing was learned, are ``und`` with score 0.
    """
    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
        if not model.languages or not len(texts):
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        else:
            total = np.concatenate([evidence(model, *run) for run in letter_runs(pc.fill_null(texts, ""))])
            likely = np.exp(total - total.max(1, keepdims=True))
            names = np.where(lettered, np.array(model.languages, object)[total.argmax(1)], UNKNOWN)
            scores = np.where(lettered, likely.max(1) / likely.sum(1), 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang", "score"])
    return predicted


def held_out(doc_id: Column) -> Column:
    """A third of all documents, which are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(model)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
