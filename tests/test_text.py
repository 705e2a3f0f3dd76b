import os

import pytest
from pyspark.sql import functions as F

from quire.plans import text as T
from tests.compare import assert_matches_sql, duck

LINES_SCHEMA = "path string, offset bigint, value string"

SQL_QUERIES = ["word_count", "tokenize", "lines_with_file", "read_lines_multi", "inverted_index",
               "word_count_per_file", "document_frequency", "top_words", "top_words_per_file",
               "vocabulary_size", "file_text_stats", "sort_word_counts", "tf_idf", "boolean_search",
               "code_point_at", "following_words"]


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, tables, name):
    d = os.path.join(data_root, tables)
    df = getattr(T, f"{name}_query")(spark, d)
    assert_matches_sql(df, d, getattr(T, f"{name.upper()}_SQL"))


def lines(spark, rows):
    return spark.createDataFrame([(p, i, v) for i, (p, v) in enumerate(rows)], LINES_SCHEMA)


@pytest.fixture
def fixture_lines(spark):
    return lines(spark, [("/x/a.txt", "red fish  red"), ("/x/a.txt", ""), ("/y/b.txt", " Red\tfish,\ffish ")])


def test_word_count_fixture(fixture_lines):
    got = sorted(tuple(r) for r in T.word_count(fixture_lines).collect())
    assert got == [("Red", 1), ("fish", 2), ("fish,", 1), ("red", 2)]


def test_inverted_index_fixture(fixture_lines):
    got = dict(tuple(r) for r in T.inverted_index(fixture_lines).collect())
    assert got == {"Red": "{b.txt=1}", "fish": "{a.txt=1, b.txt=1}", "fish,": "{b.txt=1}", "red": "{a.txt=2}"}


def test_token_rule_edge_cases(spark):
    df = lines(spark, [("/d/f", "a\x0bb c\xa0d"), ("/d/f", "x\r\ny\tz\x0cw"), ("/d/f", "   "),
                       ("/d/f", "\U00010400q été \"quoted\"")])
    toks = [r.word for r in T.tokenize_lines(df).orderBy("offset", "position").collect()]
    assert toks == ["a\x0bb", "c\xa0d", "x", "y", "z", "w", "\U00010400q", "été", "\"quoted\""]


def test_tokenize_positions_and_counts(spark):
    df = lines(spark, [("/d/f", "one two one"), ("/d/f", "")])
    got = [(r.offset, r.position, r.word) for r in T.tokenize_lines(df).orderBy("position").collect()]
    assert got == [(0, 0, "one"), (0, 1, "two"), (0, 2, "one")]


def test_base_names_merge_and_keep_characters(spark):
    df = lines(spark, [("/a/notes/chapter-07.txt", "w"), ("/b/books/chapter-07.txt", "w"), ("/c/a b+c-15.txt", "w")])
    got = {(r.file, r["count"]) for r in T.word_count_per_file(df).collect()}
    assert got == {("chapter-07.txt", 2), ("a b+c-15.txt", 1)}


def test_postings_sum_to_word_counts(spark, sf001):
    lines_df = spark.read.parquet(f"{sf001}/text_lines.parquet")
    per_file = T.word_count_per_file(lines_df).groupBy("word").agg(F.sum("count").alias("s"))
    diff = per_file.join(T.word_count(lines_df), "word", "full_outer").where("s IS NULL OR count IS NULL OR s != count")
    assert diff.count() == 0


def test_sort_order_is_utf8_bytes(spark):
    words = ["\U00010400", "a", "B", "9", "10", "～"]
    df = lines(spark, [("/d/f", " ".join(words))])
    got = [r.word for r in T.sorted_word_counts(df).orderBy("pos").collect()]
    assert got == ["10", "9", "B", "a", "～", "\U00010400"]


def test_sorted_positions_are_dense_and_ordered(spark, sf001):
    df = T.sort_word_counts_query(spark, sf001)
    rows = df.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    encoded = [r.word.encode("utf-8") for r in rows]
    assert encoded == sorted(encoded)


def test_written_sorted_part_files_concatenate_in_order(spark, fixture_lines, tmp_path):
    out = str(tmp_path / "sorted")
    T.write_sorted_word_counts(T.sorted_word_counts(fixture_lines), out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts)
    got = [line.split("\t") for line in text.splitlines()]
    assert [int(g[0]) for g in got] == [1, 2, 3, 4]
    assert [g[1] for g in got] == ["Red", "fish", "fish,", "red"]


def test_code_point_at_fixture(spark):
    df = lines(spark, [("/d/f", "Aß東\U00010400")])
    got = [T.code_points(df, k).first().code_point for k in (0, 1, 2, 3, 6, 10)]
    assert got == [65, 223, None, 26481, 66560, None]


def test_top_words_ties_break_by_word(spark):
    df = lines(spark, [("/d/f", "b a c b a c d")])
    got = [tuple(r) for r in T.top_words(df, k=3).collect()]
    assert sorted(got) == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_boolean_search_semantics(spark):
    df = lines(spark, [("/d/f1", "x y x"), ("/d/f2", "x"), ("/e/f1", "y z")])
    got = {tuple(r) for r in T.boolean_search(df, ["x", "y", "x"]).collect()}
    assert got == {("f1", 4)}
    assert T.boolean_search(df, ["x", "absent"]).count() == 0


def test_read_lines_multi_reads_repeated_folders_twice(spark):
    df = lines(spark, [("/c/news/a", "n1"), ("/c/notes/b", "o1"), ("/c/newsroom/c", "x")])
    got = sorted(r.value for r in T.lines_under(df, ["/c/news", "/c/notes", "/c/news", "/c"]).collect())
    assert got == ["n1", "n1", "n1", "o1", "o1", "x"]


def test_vocabulary_size_laws(spark, sf001):
    lines_df = spark.read.parquet(f"{sf001}/text_lines.parquet")
    v = T.vocabulary_size(lines_df).first()
    wc = T.word_count(lines_df)
    assert v.words == wc.count()
    assert v.tokens == wc.agg(F.sum("count")).first()[0]


def test_approx_distinct_words_within_bound(spark, sf001):
    got = T.approx_distinct_words_query(spark, sf001).first()
    exact = T.vocabulary_size_query(spark, sf001).first()
    assert abs(got.words_estimate - exact.words) <= 0.05 * exact.words
    assert got.tokens == exact.tokens


def test_approx_top_words_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    got = {r.word: r.estimated_count for r in T.approx_top_words_query(spark, d).collect()}
    con = duck(d)
    exact = dict(con.execute(T.WORD_COUNT_SQL).fetchall())
    total = sum(exact.values())
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0005 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.0001 * total for w in got)


def test_run_word_count_writes_sorted_text_and_guards(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_bytes(b"red fish  red\n\n")
    (src / "b.txt").write_bytes(b" Red\tfish,\x0cfish \r\n")
    out = str(tmp_path / "out")
    T.run_word_count(spark, [str(src), str(src)], out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts)
    assert text.splitlines() == ["Red\t2", "fish\t4", "fish,\t2", "red\t4"]
    with pytest.raises(Exception):
        T.run_word_count(spark, [str(src)], out)
    T.run_word_count(spark, [str(src)], out, overwrite=True)
    with pytest.raises(ValueError):
        T.run_word_count(spark, [str(src)], str(src / "nested"), overwrite=True)
    with pytest.raises(ValueError):
        T.run_word_count(spark, [str(src / "a.txt")], str(src), overwrite=True)
    assert (src / "a.txt").exists()


def test_run_inverted_index_from_files(spark, tmp_path):
    (tmp_path / "d1").mkdir()
    (tmp_path / "d2").mkdir()
    (tmp_path / "d1" / "a b+c.txt").write_bytes(b"w w\n")
    (tmp_path / "d2" / "a b+c.txt").write_bytes(b"w\n")
    (tmp_path / "d2" / "z.txt").write_bytes(b"w\xff\n")  # invalid UTF-8 made up for the test
    out = str(tmp_path / "idx")
    got = dict(tuple(r) for r in T.run_inverted_index(spark, [str(tmp_path / "d1"), str(tmp_path / "d2")], out).collect())
    assert got == {"w": "{a b+c.txt=3}", "w�": "{z.txt=1}"}


def test_sort_by_key_writes_ordered_parts(spark, tmp_path):
    from quire.operators.keyed import sort_by_key
    df = spark.createDataFrame([(w,) for w in ["b", "10", "a", "9", "B", "～"]] * 50, "k string")
    out = str(tmp_path / "sorted")
    sort_by_key(df.repartition(5), "k").write.text(out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = [line for p in parts for line in open(os.path.join(out, p), encoding="utf-8").read().splitlines()]
    assert [t.encode() for t in text] == sorted(t.encode() for t in text)
