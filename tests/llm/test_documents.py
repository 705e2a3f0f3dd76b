"""The document jobs against brute-force versions, on small rows built here.

All texts, credentials and labels are made up for the tests.
"""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from quire.llm import components, contamination, near_duplicates, packing, quality, secrets, sharding
from quire.llm.words import hash_words, windows
from quire.session import materialize

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words int, hit string, spans int, id int, shard int"


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def prose(seed, count):
    return " ".join(hashlib.md5(f"{seed}-{k}".encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop"))[:3 + k % 6]
                    for k in range(count))


@pytest.fixture(scope="module")
def texts():
    base = prose("base", 60).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (0, 1, 58, 59)]
    token = base64.b64encode(hashlib.sha256(b"made up").digest()).decode().rstrip("=")
    return ["", None, "...", "One", "one!", "a b c", "A, b; c", prose(1, 40), prose(1, 40), prose(1, 40).upper(), " ".join(base), *near,
            prose("long", 9000), f"see é {token} here", 'password = "made-up-12345" and token: ab secret:"ßx"',
            f"token={hashlib.sha1(b'x').hexdigest()} AKIA{'Q' * 16}", "benchmark " + " ".join(base[:20]) + " end"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t), i, "x", i, i, 1) for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_match_brute_force(docs, texts, monkeypatch):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in enumerate(texts) if (w := words(t))}
    links = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    smallest = {}
    for i in range(len(texts)):
        found, new = {i}, {i}
        while new:
            new = set().union(*(links.get(j, set()) for j in new)) - found
            found |= new
        smallest[i] = min(found)
    want = {i: (smallest[i], len(links.get(i, ()))) for i in range(len(texts))}
    got = {r.id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == want and any(n > 1 for _, n in want.values())
    # Buckets and blocks so small that splitting and comparing in blocks are needed give the same.
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 2)
    assert {r.id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()} == want
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in smallest if smallest[i] == i) and set(kept.columns) == set(docs.columns)


def test_pairs_at_the_wanted_similarity_are_found(spark):
    # 32 of 40 shingles are shared. Among so many pairs, the sketches of some agree far less than that.
    texts = [prose(f"pair {k}", 44).split() for k in range(3000)]
    rows = [(2 * k + half, " ".join(text[:44 - 8 * half])) for k, text in enumerate(texts) for half in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [r.id for r in found.where("n_links != 1 OR class_id != id - id % 2").collect()] == []


def test_short_texts_with_half_a_hash_in_common_are_no_copies(spark):
    names = " ".join(f"w{k}" for k in range(200000)).encode()
    hashes, starts, ends, _ = hash_words(np.frombuffer(names, np.uint8), np.array([0, len(names)]))
    halves = windows(hashes, 1) >> np.uint64(32)
    order = np.argsort(halves, kind="stable")
    k = np.flatnonzero(halves[order][1:] == halves[order][:-1])[0]
    rows = [(n, names[starts[w]:ends[w]].decode()) for n, w in enumerate(order[k:k + 2])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 0), (1, 1, 0)]


def test_one_document_of_each_group_stays_when_ids_repeat_or_lack(spark):
    rows = [(1, prose(1, 40), "a"), (1, prose(1, 40), "b"), (1, prose(2, 40), "c"), (2, prose(2, 40), "d"), (2, prose(3, 40), "e"),
            (None, prose(3, 40), "f"), (None, prose(4, 40), "g"), (None, prose(4, 40), "h"), (3, "", "i"), (3, "", "j"), (None, None, "k")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, text_hash string")
    found = Counter(tuple(r) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == Counter([(1, 1, 1)] * 3 + [(2, 1, 1), (2, 2, 1), (None, 2, 1)] + [(None, None, 1)] * 2 + [(3, 3, 0)] * 2 + [(None, None, 0)])
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    names = "".join(sorted(r.text_hash for r in kept.collect()))
    assert names in {f"{one}ce{other}ijk" for one in "ab" for other in "gh"}


def test_contamination_matches_brute_force(spark, docs, texts):
    base = prose("base", 60)
    items = [(10, base), (9, "B c"), (None, "x"), (3, None), (2, ""), (9, "B c")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    patterns = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(len(w) - min(13, len(w)) + 1 if w else 0):
            patterns[tuple(w[k:k + min(13, len(w))])].add(item)
    for part_bytes in (1 << 20, 200):
        got = {r.doc.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in contamination.search(docs, bench, part_bytes=part_bytes).collect()}
        for i, text in enumerate(texts):
            w, hit, found = words(text), set(), set()
            for pattern, ids in patterns.items():
                for k in range(len(w) - len(pattern) + 1):
                    if tuple(w[k:k + len(pattern)]) == pattern:
                        hit |= set(range(k, k + len(pattern)))
                        found |= ids - {None}
            assert got[i] == (len(w), len(hit), sorted(map(str, found))), i
    assert contamination.search(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_secrets_match_regular_expressions(docs, texts):
    weights = secrets.learn(secrets.labelled_samples(docs))
    found = {r.doc.doc_id: r for r in secrets.find_secrets(docs, weights).collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), kind, m.end()) for kind, rule in enumerate(secrets.RULES) for m in re.finditer(rule.pattern, text or "")
                      if len(m[rule.group]) >= rule.least)
        assert [(s.start, s.kind, s.end) for s in found[i].base] == want
        assert {(s.start, s.kind) for s in found[i].base} <= {(s.start, s.kind) for s in found[i].spans}
    clean = secrets.without_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    joined = " ".join(r.text or "" for r in clean.collect())
    assert "made-up-12345" not in joined and hashlib.sha1(b"x").hexdigest() not in joined and 'password = "<secret>' in joined


def test_reports_on_benchmark_items_and_secrets(spark, docs, texts, tmp_path):
    docs.union(docs).write.parquet(str(tmp_path / "documents.parquet"))
    # The same passage in many items, and items of fewer words.
    items = [(k, f"item {k} " + prose("base", 20)) for k in range(300)] + [(1000, "B c"), (1001, "One")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    digest = lambda names: hashlib.sha256(",".join(names).encode()).hexdigest()
    patterns = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12)):
            patterns[tuple(w[k:k + 13])].add(str(item))
    found, secret = defaultdict(list), defaultdict(list)
    for r in contamination.contamination_query(spark, str(tmp_path)).collect():
        found[r.doc_id].append((r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated))
    for r in secrets.secrets_query(spark, str(tmp_path)).collect():
        secret[r.doc_id].append((r.n_assign, r.n_access, r.n_hex, r.base_sha256))
    for i, text in enumerate(texts):
        w, hit, named = words(text), set(), set()
        for size in {len(p) for p in patterns}:
            for k in range(len(w) - size + 1):
                if (ids := patterns.get(tuple(w[k:k + size]))):
                    hit |= set(range(k, k + size))
                    named |= ids
        assert found[i] == [(len(w), len(hit), len(named), digest(sorted(named)), bool(hit) and 20 * len(hit) >= len(w))] * 2
        spans = sorted((m.start(), kind, m.end()) for kind, rule in enumerate(secrets.RULES) for m in re.finditer(rule.pattern, text or "")
                       if len(m[rule.group]) >= rule.least)
        counts = [sum(s[1] == kind for s in spans) for kind in range(3)]
        assert secret[i] == [(*counts, digest(f"{secrets.RULES[kind].name}:{a}:{b}" for a, kind, b in spans))] * 2


def test_redaction_of_many_and_overlapping_secrets(spark):
    # Made-up tokens: more than are handled in one run, some found by two rules at once.
    rules = [("token=", f"{k:08d}x") if k % 3 else ("secret: ", hashlib.md5(str(k).encode()).hexdigest()) for k in range(700)]
    text = " é ".join(name + value for name, value in rules) + " end"
    row = secrets.without_secrets(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert row.text == " é ".join(name + "<secret>" for name, _ in rules) + " end"


def test_model_spans_overlap_no_fixed_rule(spark):
    spans = lambda kind, places: [(a, kind, b, a, "") for a, b in places]
    base = spans(0, [(10, 20), (50, 60)]) + spans(2, [(12, 40), (300, 310)])
    judged = spans(3, [(0, 10), (15, 18), (30, 45), (45, 51), (60, 70), (80, 400), (500, 501)]) + spans(3, [(600 + k, 601 + k) for k in range(200)])
    rows = spark.createDataFrame([(base, judged), ([], judged), (base, [])], f"base {secrets._SPANS}, judged {secrets._SPANS}")
    got = [[tuple(s) for s in r[0]] for r in rows.select(secrets.apart(rows.judged, rows.base)).collect()]
    free = [j for j in judged if not any(b[0] < j[2] and j[0] < b[2] for b in base)]
    assert got == [free, judged, []]


def test_markov_models_tell_random_strings_from_words(spark, sf001):
    corpus = spark.read.parquet(f"{sf001}/documents.parquet")
    weights = secrets.learn(secrets.labelled_samples(corpus))
    random = [base64.b64encode(hashlib.sha256(f"held out {k}".encode()).digest()).decode()[:32] for k in range(200)]
    ordinary = [r.w for r in corpus.selectExpr("explode(regexp_extract_all(text, '[A-Za-z]{20,}', 0)) w").distinct().collect()]
    rows = spark.createDataFrame([(v, True) for v in random] + [(v, False) for v in ordinary], "value string, random boolean")
    marked = rows.withColumn("marked", secrets.log_ratio(rows.value, weights) >= secrets.LEAST_RATIO).groupBy("random", "marked").count()
    counts = {(r.random, r.marked): r["count"] for r in marked.collect()}
    assert counts[True, True] >= 190 and counts.get((False, True), 0) <= 0.001 * len(ordinary)


def test_packing_is_a_round_trip(docs, texts):
    rows = packing.pack(docs, capacities=(16, 64, 1024), window_chars=500).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    pieces = defaultdict(dict)
    for row in rows:
        assert len(row.text) == row.used <= row.capacity and row.capacity == min(c for c in (16, 64, 1024) if c >= row.used)
        for p in row.pieces:
            pieces[p.doc_id][p.start] = row.text[p.at:p.at + p.length]
    assert {i: "".join(v for _, v in sorted(p.items())) for i, p in pieces.items()} == {i: t or "" for i, t in enumerate(texts)}


def test_best_fit_fills_sequences():
    lengths = [1 + zlib.crc32(str(k).encode()) % 3000 for k in range(4000)]
    packed = packing.best_fit(lengths)
    assert sorted(p for _, places in packed for p in places) == list(range(4000))
    assert sum(lengths) > 0.98 * sum(capacity for capacity, _ in packed)


def test_lengths_are_chosen_for_what_is_left():
    total = lambda packed: sum(packing.training_cost(capacity) for capacity, _ in packed)
    # Two of these never fit the smallest length, but longer ones hold several with little room to spare.
    lengths = [1300 + zlib.crc32(str(k).encode()) % 600 for k in range(3000)]
    assert total(packing.best_fit(lengths)) < 0.9 * len(lengths) * packing.training_cost(2048)

    def cheapest(left):  # over all ways to choose what goes with the first piece
        if not left:
            return 0
        rest = range(1, len(left))
        sets = [(0, *more) for n in range(len(left)) for more in combinations(rest, n)]
        fits = [(min(c for c in (4, 8, 16) if c >= used), s) for s in sets if (used := sum(left[k] for k in s)) <= 16]
        return min(3 + c + cheapest([v for k, v in enumerate(left) if k not in s]) for c, s in fits)

    found = best = 0
    for case in range(40):
        lengths = [1 + zlib.crc32(f"{case} {k}".encode()) % 11 for k in range(6)]
        cost, least = sum(3 + c for c, _ in packing.best_fit(lengths, (4, 8, 16), lambda c: 3 + c)), cheapest(lengths)
        assert least <= cost <= 1.35 * least
        found, best = found + cost, best + least
    assert found <= 1.1 * best


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {k // 5}" for k in range(1000)] + ["hot"] * 500 + [None, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = sharding.shard_documents(docs).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    homes = defaultdict(set)
    for r in rows:
        assert r.text_crc32 == zlib.crc32((texts[r.id] or "").encode()) and r.size == len((texts[r.id] or "").encode()) + 1
        homes[texts[r.id]].add(r.shard)
    assert sum(len(h) > 1 for t, h in homes.items() if t != "hot") < 60  # of 200 groups of five copies
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.learn(docs, labels)
    scored = docs.join(labels, "doc_id").where(quality.held_out(docs.doc_id)).select("quality", quality.score(model)("text").alias("score"))
    rows = scored.collect()
    assert sum((r.score >= quality.LEAST_SCORE) == r.quality for r in rows) >= 0.95 * len(rows)
    untrained = quality.learn(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality.score(untrained)("text")).distinct().collect()} == {0.5}


def test_quality_scores_odd_texts(docs, texts):
    rows = docs.select("doc_id", quality.score(quality.train(["good text", "$$$ !!!"], [1, 0]))("text").alias("score")).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)


def test_components_take_few_steps_and_lead_to_the_smallest_node(spark, monkeypatch):
    chain = [(k * 7919 % 3001, (k + 1) * 7919 % 3001) for k in range(2500)]
    links = spark.createDataFrame([*chain, (5000, 5000), (9000, 8000), (None, 1)], "a bigint, b bigint")
    ends = {node for link in chain for node in link}
    wanted = {**dict.fromkeys(ends, min(ends)), 5000: 5000, 8000: 8000, 9000: 8000}
    stored = []
    monkeypatch.setattr(components, "materialize", lambda df, name: stored.append(name) or materialize(df, name))
    assert {r.node: r.component for r in components.connected_components(links).collect()} == wanted
    assert len(stored) == 2
    monkeypatch.setattr(components, "TASK_LINKS", 100)  # so that rounds come first
    assert {r.node: r.component for r in components.connected_components(links).collect()} == wanted
    assert len(stored) > 4
