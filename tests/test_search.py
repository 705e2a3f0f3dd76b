"""Phrase search, ranked search and spelling suggestions, against SQL and plain versions."""

import random

from pyspark.sql import functions as F

from quire.plans import search, spelling
from tests.compare import assert_matches_sql


def test_phrases_match_sql(spark, sf0001, odd):
    for tables in (sf0001, odd):
        assert_matches_sql(search.phrase_search_query(spark, tables), tables, search.PHRASE_SEARCH_SQL)


def test_phrases_overlap_but_never_span_lines(spark):
    lines = spark.createDataFrame([("x/one", "a a  a\tb"), ("y/one", "a"), ("two", "b a"), ("two", "b a"), ("two", None), ("two", "")], "path string, value string")
    phrases = spark.createDataFrame([("a a",), (" a\ta ",), ("a",), ("b a",), ("a b a",), ("a z",), ("",), (None,)], "phrase string")
    got = {tuple(r) for r in search.phrase_search(lines, phrases).collect()}
    assert got == {("a a", "one", 2), ("a", "one", 4), ("a", "two", 2), ("b a", "two", 2)}


def test_long_phrases_are_compared_word_for_word(spark):
    words = [f"w{k}" for k in range(9)]
    lines = [("f", " ".join(words)), ("f", " ".join(words[1:])), ("g", " ".join(["x", *words, *words])), ("g", "a a a a a a"), ("g", "w3 w4 w5")]
    phrases = [" ".join(words), " ".join(words[:4] + ["x"]), " ".join(words[2:7]), "a a a a", "w0 w1 w2 w4 w5 w6", "w8 w0 w1 w2"]
    got = search.phrase_search(spark.createDataFrame(lines, "path string, value string"), spark.createDataFrame([(p,) for p in phrases], "phrase string"))
    assert {tuple(r) for r in got.collect()} == {(phrases[0], "f", 1), (phrases[0], "g", 2), (phrases[2], "f", 2), (phrases[2], "g", 2),
                                                 ("a a a a", "g", 3), ("w8 w0 w1 w2", "g", 1)}


def test_phrases_that_share_words_do_not_multiply_places(spark, monkeypatch):
    stored = {}
    write = search.materialize
    monkeypatch.setattr(search, "materialize", lambda df, name: stored.setdefault(name, write(df, name)))
    lines = [(f"f{k % 5}", f"a b{k % 100} a") for k in range(3000)]
    phrases = [(f"a b{k}",) for k in range(100)] + [(f"b{k} a z",) for k in range(100)]
    got = search.phrase_search(spark.createDataFrame(lines, "path string, value string"), spark.createDataFrame(phrases, "phrase string"))
    assert {r.hits for r in got.collect()} == {30} and sum(df.count() for df in stored.values()) < 1000


def test_ranking_matches_scoring_every_file(spark, sf0001, odd):
    for tables in (sf0001, odd):
        assert_matches_sql(search.ranked_search_query(spark, tables), tables, search.RANKED_SEARCH_SQL)


def test_ranking_in_many_slices_matches_scoring_every_file(spark, sf0001, odd, monkeypatch):
    for name, size in (("SLICE_POSTINGS", 5000), ("SHARE_WORDS", 500), ("STRIP", 300)):
        monkeypatch.setattr(search, name, size)
    for tables in (sf0001, odd):
        assert_matches_sql(search.ranked_search_query(spark, tables), tables, search.RANKED_SEARCH_SQL)


def test_candidates_of_a_frequent_word_are_not_shuffled(spark, monkeypatch):
    made = []
    real = search.best_of_slices
    monkeypatch.setattr(search, "best_of_slices", lambda *args: made.append(real(*args)) or made[-1])
    lines = spark.createDataFrame([(f"file {k:04}", "common " * (1 + k % 2)) for k in range(3000)], "path string, value string")
    queries = spark.createDataFrame([(f"common {k}",) for k in range(50)], "query string")
    found = search.ranked_search(lines, queries).collect()
    assert sorted({r.file for r in found}) == [f"file {k:04}" for k in range(1, 20, 2)] and len(found) == 500
    assert made[0].count() == 500  # of 150,000 pairs of a query and a file with its word


def test_ranking_skips_blocks_that_cannot_matter(spark):
    chance = random.Random(3)
    lines = [(f"file {k}", " ".join(["common"] * chance.randrange(1, 30) + ["filler"] * chance.randrange(60) + ["rare"] * (k % 100 == 0))) for k in range(2000)]
    index = search.ranking_index(spark.createDataFrame(lines, "path string, value string")).cache()
    words = spark.createDataFrame([(1, "common"), (2, "common"), (2, "rare")], "query bigint, word string")
    needed = search.needed_blocks(index, words, 10, 2e-6)
    read = {r.query: r.n for r in needed.join(index, ["word", "block"]).groupBy("query").agg(F.count("*").alias("n")).collect()}
    assert read[1] < 1000 and 10 <= read[2] <= 20  # of 2000 and 2020 postings


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_suggestions_match_comparing_all_pairs(spark):
    chance = random.Random(8)
    words = {"".join(chance.choice("abcé\U0001f600") for _ in range(chance.randrange(1, 7))): chance.randrange(1, 12) for _ in range(260)}
    long = "".join(chance.choice("xyz") for _ in range(300))
    words |= {long: 5, long[:100] + "q" + long[101:250] + long[251:]: 4, long[::-1]: 9}
    want = set()
    for word, n in words.items():
        near = [(edits(word, u), -m, u.encode(), u) for u, m in words.items() if m > n and abs(len(u) - len(word)) < 3]
        if near and min(near)[0] < 3:
            distance, m, _, u = min(near)
            want.add((word, n, u, -m, distance))
    got = spelling.misspelled_words(spark.createDataFrame(list(words.items()), "word string, count bigint"))
    assert {tuple(r) for r in got.collect()} == want and {r[4] for r in want} == {1, 2}
