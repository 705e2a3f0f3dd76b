"""Key words against a direct solution of each file's equations."""

import re
from collections import defaultdict

import numpy as np
import pytest

from quire.plans import keywords
from quire.plans.keywords import key_words, key_words_query


def solved(lines):
    """{(file, word): rank} by solving one dense linear system for each file."""
    rows = defaultdict(list)
    for path, value in lines:
        rows[path.rsplit("/", 1)[-1]].append(re.findall(r"[^ \t\n\r\f]+", value or ""))
    ranks = {}
    for file, texts in rows.items():
        place = {w: i for i, w in enumerate(sorted({w for words in texts for w in words}))}
        n = len(place)
        weight = np.zeros((n, n))
        for words in texts:
            for a, b in zip(words, words[1:]):
                if a != b:
                    weight[place[a], place[b]] += 1
                    weight[place[b], place[a]] += 1
        total = weight.sum(0)
        flow = np.where(total > 0, weight / np.maximum(total, 1), 1 / max(n, 1))
        rank = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / max(n, 1)))
        ranks |= {(file, w): rank[i] for w, i in place.items()}
    return ranks


def check(result, want):
    got = {(r.file, r.word): r["rank"] for r in result.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - v) <= 0.001 * v for k, v in want.items())
    files = defaultdict(float)
    for (file, _), rank in got.items():
        files[file] += rank
    assert all(total == pytest.approx(1, abs=1e-3) for total in files.values())


def test_ranks_of_made_up_files(spark):
    lines = [("x/star", f"hub leaf{k}") for k in range(40)] + [("y/star", "hub hub  hub"), ("star", "lonely"), ("star", None), ("star", "")]
    lines += [("chain", " ".join(f"w{k}" for k in range(60))), ("two", "a b"), ("two", "c d c\td"), ("alone", "a"), ("alone", "b b"), ("blank", " ")]
    check(key_words(spark.createDataFrame(lines, "path string, value string")), solved(lines))
    assert key_words(spark.createDataFrame([("f", "one"), ("f", None)], "path string, value string")).collect()[0]["rank"] == pytest.approx(1)
    assert key_words(spark.createDataFrame([], "path string, value string")).count() == 0


def test_ranks_of_the_text_table(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet").select("path", "value").collect()
    check(key_words_query(spark, sf0001), solved(lines))


def test_only_large_files_are_ranked_by_joins(spark, monkeypatch):
    lines = [("x/large", f"a b{k} c{k % 7} a") for k in range(40)] + [("large", "lonely")] + [("small", "a b c a"), ("small", "d"), ("y/small", "b d")]
    taken = []
    by_joins = keywords.ranked_by_joins
    monkeypatch.setattr(keywords, "ranked_by_joins", lambda rows, accuracy: taken.extend(r.path for r in rows.collect()) or by_joins(rows, accuracy))
    frame = spark.createDataFrame(lines, "path string, value string")
    check(key_words(frame), solved(lines))
    assert not taken
    monkeypatch.setattr(keywords, "FILE_CHARS", 100)
    check(key_words(frame), solved(lines))
    assert set(taken) == {"large"}
