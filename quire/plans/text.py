"""Text-corpus jobs: word counts, inverted index and the corpus statistics built on them.

Every job takes a DataFrame of lines with ``path`` and ``value`` (the layout of the lines table)
and returns a DataFrame. ``*_query(spark, tables_dir)`` runs a job over the ``text_lines`` table
in ``tables_dir``; ``run_*`` functions run the file-to-file form of a job.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view named ``text_lines``;
the tests compare the job with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import base_name, code_point_at, format_postings, tokens
from quire.operators.keyed import global_positions, top_k_per_group, sum_by_key
from quire.operators.text import postings, tokenize, word_file_counts
from quire.session import materialize
from quire.sources.tables import read_table
from quire.sources.text import check_output, read_lines, read_lines_with_file, write_kv_text

# DuckDB spelling of the token rule, shared by the reference SQL below.
_SQL_TOKENS = r"regexp_extract_all(value, '[^ \t\n\r\f]+')"
_SQL_FILE = r"regexp_extract(path, '[^/]*$')"
_SQL_WORD_COUNTS = f"SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest({_SQL_TOKENS}) AS word FROM text_lines) GROUP BY word"
_SQL_FILE_COUNTS = (f"SELECT file, word, count(*)::BIGINT AS count FROM (SELECT {_SQL_FILE} AS file, "
                    f"unnest({_SQL_TOKENS}) AS word FROM text_lines) GROUP BY file, word")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


# --- word count -------------------------------------------------------------------------------

def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """(word, count) for every distinct token, repeats within a line included.

    Plan: explode -> partial count -> exchange on word -> final count. Hot words collapse to one
    row per task before the shuffle.
    """
    return sum_by_key(tokenize(lines, value), "word")


WORD_COUNT_SQL = _SQL_WORD_COUNTS


def word_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(_lines(spark, tables_dir))


def run_word_count(spark: SparkSession, inputs: Sequence[str], output: str, overwrite: bool = False) -> DataFrame:
    """Count words in text files and write ``word<TAB>count`` lines sorted by word.

    Any number of inputs are read as one bag. An output overlapping an input is refused; an
    existing output is replaced only with ``overwrite``.
    """
    check_output(spark, output, inputs, overwrite)
    counts = word_count(read_lines(spark, inputs))
    write_kv_text(counts, output, "word", "count", sort_by=["word"], overwrite=overwrite)
    return counts


# --- tokens and lines ---------------------------------------------------------------------------

def tokenize_lines(lines: DataFrame) -> DataFrame:
    """(path, offset, position, word): one row per token occurrence."""
    return tokenize(lines, "value", keep=("path", "offset"), position="position") \
        .select("path", "offset", "position", "word")


TOKENIZE_SQL = (f"SELECT path, \"offset\", unnest(generate_series(0, len(t) - 1))::INT AS position, "
                f"unnest(t) AS word FROM (SELECT path, \"offset\", {_SQL_TOKENS} AS t FROM text_lines)")


def tokenize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize_lines(_lines(spark, tables_dir))


def lines_with_file(lines: DataFrame) -> DataFrame:
    """(file, value): each line with the base name of its path."""
    return lines.select(base_name("path").alias("file"), F.col("value"))


LINES_WITH_FILE_SQL = f"SELECT {_SQL_FILE} AS file, value FROM text_lines"


def lines_with_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_with_file(_lines(spark, tables_dir))


def lines_under(lines: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """(value) for every line below each listed folder, once per listing; nothing deduplicated.

    The folders are a small parameter list: each becomes its own scan with a prefix filter that
    reaches the Parquet reader, and the scans form a bag union, as reading the folders would.
    """
    if not prefixes:
        raise ValueError("at least one folder is required")
    parts = [lines.where(F.col("path").startswith(p.rstrip("/") + "/")).select("value") for p in prefixes]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


# Folders read by the registered query: the whole corpus, a sub-folder of it and the corpus again.
READ_LINES_MULTI_FOLDERS = ("/corpus", "/corpus/batch-000", "/corpus")
READ_LINES_MULTI_SQL = (
    "SELECT value FROM text_lines t JOIN (VALUES "
    + ", ".join(f"({i}, '{p}')" for i, p in enumerate(READ_LINES_MULTI_FOLDERS))
    + ") p(i, prefix) ON starts_with(t.path, p.prefix || '/')")


def read_lines_multi_query(spark: SparkSession, tables_dir: str,
                           folders: Sequence[str] = READ_LINES_MULTI_FOLDERS) -> DataFrame:
    return lines_under(_lines(spark, tables_dir), folders)


# --- inverted index -----------------------------------------------------------------------------

def word_count_per_file(lines: DataFrame) -> DataFrame:
    """(file, word, count): occurrences of each word per file base name."""
    return word_file_counts(lines).select("file", "word", "count")


WORD_COUNT_PER_FILE_SQL = _SQL_FILE_COUNTS


def word_count_per_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_per_file(_lines(spark, tables_dir))


def inverted_index(lines: DataFrame) -> DataFrame:
    """(word, postings): ``{file=n, ...}`` per word, files in byte order.

    Two aggregations: a partial count per (file, word), then one gather per word of its
    (file, count) pairs, so the shuffled list holds one entry per file, not per occurrence.
    """
    return postings(word_file_counts(lines)).select("word", format_postings("entries").alias("postings"))


INVERTED_INDEX_SQL = (f"SELECT word, '{{' || string_agg(file || '=' || count::VARCHAR, ', ' ORDER BY file) || '}}' "
                      f"AS postings FROM ({_SQL_FILE_COUNTS}) GROUP BY word")


def inverted_index_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverted_index(_lines(spark, tables_dir))


def run_inverted_index(spark: SparkSession, inputs: Sequence[str], output: str, overwrite: bool = False) -> DataFrame:
    """Index text files by base name and write ``word<TAB>{file=n, ...}`` sorted by word."""
    check_output(spark, output, inputs, overwrite)
    lines = read_lines_with_file(spark, inputs)
    counts = tokenize(lines, "value", keep=("file",)).groupBy("file", "word").agg(F.count(F.lit(1)).alias("count"))
    index = postings(counts).select("word", format_postings("entries").alias("postings"))
    write_kv_text(index, output, "word", "postings", sort_by=["word"], overwrite=overwrite)
    return index


def document_frequency(lines: DataFrame) -> DataFrame:
    """(word, files): number of distinct files containing each word."""
    return word_file_counts(lines).groupBy("word").agg(F.count(F.lit(1)).alias("files"))


DOCUMENT_FREQUENCY_SQL = f"SELECT word, count(*)::BIGINT AS files FROM ({_SQL_FILE_COUNTS}) GROUP BY word"


def document_frequency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_frequency(_lines(spark, tables_dir))


# --- rankings -----------------------------------------------------------------------------------

def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """(rank, word, count): the k most frequent words, count descending then word ascending.

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of k rows per task.
    """
    best = word_count(lines).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    return top_k_per_group(best.withColumn("_all", F.lit(0)), "_all",
                           [F.col("count").desc(), F.col("word").asc()], k) \
        .select("rank", "word", "count")


TOP_WORDS_SQL = (f"SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS rank, word, count "
                 f"FROM ({_SQL_WORD_COUNTS}) QUALIFY rank <= 100")


def top_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(_lines(spark, tables_dir))


def top_words_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """(file, rank, word, count): each file's k most frequent words."""
    return top_k_per_group(word_file_counts(lines), "file", [F.col("count").desc(), F.col("word").asc()], k) \
        .select("file", "rank", "word", "count")


TOP_WORDS_PER_FILE_SQL = (f"SELECT file, row_number() OVER (PARTITION BY file ORDER BY count DESC, word)::INT AS rank, "
                          f"word, count FROM ({_SQL_FILE_COUNTS}) QUALIFY rank <= 10")


def top_words_per_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words_per_file(_lines(spark, tables_dir))


# --- corpus statistics --------------------------------------------------------------------------

def vocabulary_size(lines: DataFrame) -> DataFrame:
    """One row: lines, empty_lines, tokens and distinct words.

    Line totals and the distinct-word count come from two partial aggregates whose one-row
    results are added up through a union, so no join is needed.
    """
    counted = lines.select(F.size(tokens("value")).alias("n"))
    per_line = counted.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("n") == 0).cast("bigint")).alias("empty_lines"),
        F.sum(F.col("n").cast("bigint")).alias("tokens"),
        F.lit(0).cast("bigint").alias("words"))
    per_word = word_count(lines).agg(
        F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("empty_lines"),
        F.lit(0).cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("words"))
    both = per_line.unionByName(per_word)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("lines", "empty_lines", "tokens", "words")])


VOCABULARY_SIZE_SQL = (
    f"SELECT count(*)::BIGINT AS lines, count(*) FILTER (WHERE len({_SQL_TOKENS}) = 0)::BIGINT AS empty_lines, "
    f"coalesce(sum(len({_SQL_TOKENS})), 0)::BIGINT AS tokens, "
    f"(SELECT count(*) FROM ({_SQL_WORD_COUNTS}))::BIGINT AS words FROM text_lines")


def vocabulary_size_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary_size(_lines(spark, tables_dir))


def file_text_stats(lines: DataFrame) -> DataFrame:
    """(path, lines, empty_lines, tokens, words, max_chars) per full path.

    Line-level totals and distinct words per path are two aggregates joined on path; both sides
    hold one row per path.
    """
    per_line = lines.select("path", F.size(tokens("value")).alias("n"), F.char_length("value").alias("chars"))
    totals = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("n") == 0).cast("bigint")).alias("empty_lines"),
        F.sum(F.col("n").cast("bigint")).alias("tokens"),
        F.max("chars").cast("int").alias("max_chars"))
    words = tokenize(lines, "value", keep=("path",)).select("path", "word").distinct() \
        .groupBy("path").agg(F.count(F.lit(1)).alias("words"))
    words = words.withColumnRenamed("path", "_wpath")
    joined = totals.join(words, totals["path"].eqNullSafe(words["_wpath"]), "left")
    return joined.select(
        "path", "lines", "empty_lines", "tokens",
        F.coalesce(F.col("words"), F.lit(0)).cast("bigint").alias("words"), "max_chars")


FILE_TEXT_STATS_SQL = (
    f"WITH t AS (SELECT path, value, {_SQL_TOKENS} AS toks FROM text_lines), "
    f"w AS (SELECT path, count(DISTINCT word)::BIGINT AS words FROM (SELECT path, unnest(toks) AS word FROM t) GROUP BY path) "
    f"SELECT t.path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE len(toks) = 0)::BIGINT AS empty_lines, "
    f"sum(len(toks))::BIGINT AS tokens, coalesce(any_value(w.words), 0)::BIGINT AS words, max(length(value))::INT AS max_chars "
    f"FROM t LEFT JOIN w ON t.path = w.path GROUP BY t.path")


def file_text_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_text_stats(_lines(spark, tables_dir))


def sorted_word_counts(lines: DataFrame) -> DataFrame:
    """(pos, word, count): word counts numbered in ascending UTF-8 byte order of the word."""
    return global_positions(word_count(lines), [F.col("word").asc()]).select(
        F.col("pos").cast("bigint"), "word", "count")


SORT_WORD_COUNTS_SQL = f"SELECT row_number() OVER (ORDER BY word)::BIGINT AS pos, word, count FROM ({_SQL_WORD_COUNTS})"


def sort_word_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_word_counts(_lines(spark, tables_dir))


def write_sorted_word_counts(counts: DataFrame, output: str, overwrite: bool = False) -> None:
    """Write (pos, word, count) as ordered part files: concatenated in name order they ascend."""
    counts.orderBy("pos").select(F.concat_ws("\t", F.col("pos").cast("string"), "word",
                                             F.col("count").cast("string")).alias("value")) \
        .write.mode("overwrite" if overwrite else "errorifexists").text(output)


# --- relevance ----------------------------------------------------------------------------------

def tf_idf(lines: DataFrame) -> DataFrame:
    """(file, word, tf, idf, tf_idf) for every word of every file.

    tf = count / tokens in the file, idf = ln(N / files containing the word), N = files with a
    token. The (file, word) counts feed four consumers, so they are written once to the
    checkpoint folder instead of being recounted from the lines by each. File totals and
    document frequencies are aggregates joined back on their keys; N is a scalar subquery.
    Adaptive execution broadcasts the small sides and splits skewed keys.
    """
    counts = materialize(word_file_counts(lines), "file-word-counts")
    file_tokens = counts.groupBy("file").agg(F.sum("count").alias("_file_tokens"))
    doc_freq = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    n_files = file_tokens.select(F.count(F.lit(1)).cast("double")).scalar()
    joined = counts.join(file_tokens, "file").join(doc_freq, "word")
    tf = F.col("count").cast("double") / F.col("_file_tokens").cast("double")
    idf = F.log(n_files / F.col("_df").cast("double"))
    scored = joined.select("file", "word", tf.alias("tf"), idf.alias("idf"))
    return scored.withColumn("tf_idf", F.col("tf") * F.col("idf"))


TF_IDF_SQL = (
    f"WITH c AS ({_SQL_FILE_COUNTS}), ft AS (SELECT file, sum(count) AS total FROM c GROUP BY file), "
    f"df AS (SELECT word, count(*) AS df FROM c GROUP BY word), n AS (SELECT count(*)::DOUBLE AS n FROM ft) "
    f"SELECT c.file, c.word, c.count::DOUBLE / ft.total::DOUBLE AS tf, ln(n.n / df.df::DOUBLE) AS idf, "
    f"(c.count::DOUBLE / ft.total::DOUBLE) * ln(n.n / df.df::DOUBLE) AS tf_idf "
    f"FROM c JOIN ft ON c.file = ft.file JOIN df ON c.word = df.word, n")


def tf_idf_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tf_idf(_lines(spark, tables_dir))


def boolean_search(lines: DataFrame, words: Sequence[str]) -> DataFrame:
    """(file, hits): files containing every query word, hits = total occurrences of them.

    The query words are a small parameter list, applied as an IN filter right after the explode,
    so only matching tokens reach the aggregation.
    """
    wanted = sorted(set(words))
    if not wanted:
        raise ValueError("the query needs at least one word")
    toks = tokenize(lines.select(base_name("path").alias("file"), "value"), "value", keep=("file",))
    hits = toks.where(F.col("word").isin(wanted)).groupBy("file", "word").agg(F.count(F.lit(1)).alias("n"))
    return hits.groupBy("file").agg(F.count(F.lit(1)).alias("_words"), F.sum("n").alias("hits")) \
        .where(F.col("_words") == len(wanted)).select("file", F.col("hits").cast("bigint"))


# Query words of the registered search: two frequent words of the corpus.
BOOLEAN_SEARCH_WORDS = ("le", "vind")
BOOLEAN_SEARCH_SQL = (
    f"SELECT file, sum(count)::BIGINT AS hits FROM ({_SQL_FILE_COUNTS}) WHERE word IN ("
    + ", ".join(f"'{w}'" for w in BOOLEAN_SEARCH_WORDS)
    + f") GROUP BY file HAVING count(*) = {len(set(BOOLEAN_SEARCH_WORDS))}")


def boolean_search_query(spark: SparkSession, tables_dir: str,
                         words: Sequence[str] = BOOLEAN_SEARCH_WORDS) -> DataFrame:
    return boolean_search(_lines(spark, tables_dir), words)


# --- bytes --------------------------------------------------------------------------------------

def code_points(lines: DataFrame, byte_offset: int) -> DataFrame:
    """(path, offset, code_point): the code point starting at a UTF-8 byte offset of each line."""
    if byte_offset < 0:
        raise ValueError("byte offset must be non-negative")
    return lines.select("path", "offset", code_point_at("value", byte_offset).alias("code_point"))


# Byte offset used by the registered query.
CODE_POINT_OFFSET = 3
_SQL_HEX = "hex(encode(value))"
CODE_POINT_AT_SQL = (
    f"SELECT path, \"offset\", (CASE WHEN octet_length(encode(value)) <= {CODE_POINT_OFFSET} THEN NULL "
    f"WHEN substring({_SQL_HEX}, {2 * CODE_POINT_OFFSET + 1}, 1) IN ('8', '9', 'A', 'B') THEN NULL "
    f"ELSE unicode(decode(unhex(substring({_SQL_HEX}, {2 * CODE_POINT_OFFSET + 1})))) END)::INT AS code_point "
    f"FROM text_lines")


def code_point_at_query(spark: SparkSession, tables_dir: str, byte_offset: int = CODE_POINT_OFFSET) -> DataFrame:
    return code_points(_lines(spark, tables_dir), byte_offset)


# --- sketches -----------------------------------------------------------------------------------

def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(words_estimate, tokens): HyperLogLog++ distinct-token estimate and the exact token total.

    One global aggregate: each task builds a sketch and the sketches merge; no words are shuffled.
    """
    return tokenize(lines, "value").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("words_estimate"),
        F.count(F.lit(1)).alias("tokens"))


def approx_distinct_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(_lines(spark, tables_dir))


# Frequent-items sketch size: its a-priori error bound is 3.5 / map size of all tokens, with the
# map sized to the next power of two above this, so about 0.00003 of the tokens.
HEAVY_HITTER_TRACKED = 100000


def approx_top_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """(word, estimated_count) for the words holding at least ``support`` of all tokens.

    A frequent-items sketch per task merges into one, so memory is fixed whatever the
    vocabulary. Words are kept when their estimate reaches 3/4 of the support, which includes
    every word at or above the support and excludes every word below half of it.
    """
    top_n = int(2 / support)
    sketch = F.expr(f"approx_top_k(word, {top_n}, {HEAVY_HITTER_TRACKED})")
    agg = tokenize(lines, "value").agg(F.count(F.lit(1)).alias("_total"), sketch.alias("_top"))
    items = agg.select("_total", F.explode("_top").alias("_item"))
    return items.where(F.col("_item.count") >= F.lit(0.75 * support) * F.col("_total")) \
        .select(F.col("_item.item").alias("word"), F.col("_item.count").cast("double").alias("estimated_count"))


def approx_top_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_words(_lines(spark, tables_dir))


# --- neighbouring words ---------------------------------------------------------------------------

def following_words(lines: DataFrame) -> DataFrame:
    """(word, next_word, count, share): how often each word comes directly after another in a line.

    ``share`` is the count's part in all pairs that begin with ``word``. The pair counts are
    stored once; a word's total is added up from them and joined back, so a very frequent word
    stays spread over many tasks.
    """
    words = lines.select(tokens("value").alias("_words")).where(F.size("_words") > 1)
    pairs = F.arrays_zip(F.col("_words").alias("word"), F.slice("_words", 2, F.size("_words")).alias("next_word"))
    counts = (words.select(F.explode(pairs).alias("_p")).where("_p.next_word IS NOT NULL").select("_p.*")
              .groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("count")))
    counts = materialize(counts, "word-pairs")
    totals = counts.groupBy("word").agg(F.sum("count").alias("_total"))
    return counts.join(totals, "word").select(
        "word", "next_word", "count", (F.col("count").cast("double") / F.col("_total").cast("double")).alias("share"))


def following_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return following_words(_lines(spark, tables_dir))


FOLLOWING_WORDS_SQL = (
    f"WITH t AS (SELECT {_SQL_TOKENS} AS t FROM text_lines), i AS (SELECT t, unnest(range(1, len(t))) AS i FROM t), "
    f"c AS (SELECT t[i] AS word, t[i + 1] AS next_word, count(*)::BIGINT AS count FROM i GROUP BY ALL) "
    f"SELECT word, next_word, count, count::DOUBLE / (sum(count) OVER (PARTITION BY word))::DOUBLE AS share FROM c")
