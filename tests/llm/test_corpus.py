"""Manifest, language and phrase jobs against plain versions, on small rows built here.

All texts are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quire.llm import collocations, languages, manifests

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, tree int, words string, score double"


def lowered(text):
    return None if text is None else re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def documents(spark, rows, path):
    """Rows of (doc_id, text, lang, source), with further columns named like some that the jobs use."""
    spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), "x", 7, None, 0.5) for r in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(5)
    common = {"en": "the of and big Dog house tree runs".split(), "fr": "le la est très grand Chien maison arbre".split(), None: "uno due tre".split()}
    texts = []
    for k in range(700):
        lang = chance.choice(["en", "en", "en", "fr", None])
        pool = [*common[lang], *(f"{lang}{chance.randrange(300)}" for _ in range(3))]
        text = "".join(chance.choice(pool) + chance.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(chance.randrange(60)))
        texts.append((k, text, lang, chance.choice(["a", "a", "a", "é", "B", None, f"single {k}" if k % 50 == 0 else "a"])))
    return [*texts, texts[3], texts[3], (None, "No id.", "en", "a"), (9000, None, "en", "a"), (9001, "", "fr", "a"), (9002, "...", None, "a"),
            (9003, "Nul\x00byte nul\x00byte", "en", "a"), (9004, "a long one " * 30000, "en", "a")]


def test_phrases_match_plain_counting(spark, rows, tmp_path, monkeypatch):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text) or ""):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                found[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    want = []
    for lang, counts in found.items():
        ranked = []
        for phrase, a in counts.items():
            longer = max((n for p, n in counts.items() if len(p) == 3 > len(phrase) and n >= 10 and phrase in (p[:2], p[1:])), default=0) if a >= 10 else 0
            if len(phrase) > 1 and a >= 10 and 100 * longer < 50 * a:
                score, k = min((1000000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        want += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:2000])]
    path = documents(spark, rows, tmp_path / "phrases")
    assert sorted(map(tuple, collocations.collocations_query(spark, path).collect())) == sorted(want) and len(want) > 50
    # Chunks so small that buckets go on in the next one give the same.
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 64)
    monkeypatch.setattr(collocations, "RUN_BYTES", 500)
    assert sorted(map(tuple, collocations.collocations_query(spark, path).collect())) == sorted(want)
    # So do buckets whose different windows are too many to be held.
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(collocations, "HELD_BYTES", 5000)
    assert sorted(map(tuple, collocations.collocations_query(spark, path).collect())) == sorted(want)


def test_rare_windows_are_cut_in_buckets_of_any_size(spark, monkeypatch):
    text = " ".join(f"a b{k % 3000} c{k}" for k in range(9000)) + " x y z" * 20
    windows = collocations.longest_windows(spark.createDataFrame([("en", text)], "lang string, text string"), 3, 1)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 20000)
    rows = collocations.without_rare_ends(windows, 3, 10).collect()
    assert {r.words for r in rows if r.kept == 3} == {"x y z", "y z x", "z x y"}
    assert sum(r.n for r in rows) == 27060 and {r.words for r in rows if r.kept == 2} == {"y z"}


def test_phrase_scores_beyond_64_bits_are_exact(spark):
    text = " ".join(["a b"] * 2_000_000)
    got = collocations.collocations(spark.createDataFrame([(text, None)], "text string, lang string"), longest=2).collect()
    n = 2_000_000
    assert [tuple(r)[2:] for r in got] == [("a b", n, n, n, 2 * n, 1000000), ("b a", n - 1, n, n, 2 * n, 1000000 * (n - 1) ** 2 // n ** 2)]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_manifest_matches_plain_hashing(spark, rows, tmp_path):
    def leaf(row, text):
        fields = [row[0], row[3], row[2], None if row[1] is None else len(row[1]), text]
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))

    def grow(nodes):
        tree = [nodes]
        while len(tree[-1]) > 1:
            tree.append([sha(*tree[-1][k:k + 16]) for k in range(0, len(tree[-1]), 16)])
        return tree

    def climb(tree, k, digest, siblings):
        for level in tree[:-1]:
            left, right = level[k - k % 16:k], level[k + 1:k - k % 16 + 16]
            digest, k = sha(*left, digest, *right), k // 16
            siblings += left + right
        return digest

    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append((row[0] is not None, row[0] or 0, leaf(row, row[1]), row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: grow([r[2] for r in sorted(groups[name])]) for name in names}
    top = grow([trees[name][-1][0] for name in names])
    want = []
    for place, name in enumerate(names):
        for k, (_, _, digest, row) in enumerate(sorted(groups[name])):
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            siblings = []
            folded = climb(top, place, climb(trees[name], k, leaf(row, lowered(row[1])) if changed else digest, siblings), siblings)
            want.append((row[0], digest, trees[name][-1][0], top[-1][0], sha(*siblings), folded, folded == top[-1][0]))
    order = lambda r: (r[0] is None, r[0] or 0, r[4])
    got = manifests.manifest_query(spark, documents(spark, rows, tmp_path / "manifest"))
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order) and 0 < sum(r[-1] for r in want) < len(want)


def test_manifest_of_one_row_and_of_none(spark, rows, tmp_path):
    single = manifests.manifest_query(spark, documents(spark, rows[:1], tmp_path / "one")).first()
    assert single.leaf == single.subroot == single.root and single.proof_sha256 == sha()
    empty = spark.createDataFrame([], SCHEMA)
    assert manifests.proofs(empty, "doc_id", "source", manifests.digest(F.col("text"))).count() == 0


def test_held_out_languages_are_told(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    found = languages.language_query(spark, sf001).join(docs, "doc_id").where("held_out AND lang IS NOT NULL AND text RLIKE '[a-z]'")
    right, count = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 100 and right > 0.98


def test_unknown_words_fall_back_to_their_letters(spark):
    rows = [(k, f"Straßen häuser schön {k % 7} über", "de") for k in range(20)] + [(k, "streets houses thing through the", "en") for k in range(20, 40)]
    rows += [(40, "街道很漂亮", "zh"), (None, "ignored", "xx"), (41, None, "xx"), (42, "no language", None)]
    model = languages.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.languages == ["de", "en", "zh"]
    texts = {"Häuserstraße": "de", "THROUGHOUT": "en", "漂亮": "zh", "the häuser straßen schön": "de", None: "und", "": "und", "123 ... !?": "und",
             "the " * 200000: "en", "é the": "en"}
    docs = spark.createDataFrame([(t, w) for t, w in texts.items()], "text string, want string")
    got = docs.select("want", languages.predict(model)(F.col("text")).alias("found")).collect()
    assert [r.found.lang for r in got] == [r.want for r in got] and all(0 <= r.found.score <= 1 for r in got)
    nothing = languages.learn(docs.select(F.lit(1).alias("doc_id"), "text", F.lit(None).alias("lang")))
    assert {tuple(r.found) for r in docs.select(languages.predict(nothing)(F.col("text")).alias("found")).collect()} == {("und", 0.0)}
