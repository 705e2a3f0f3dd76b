"""Hot keys: one station with a third of all lines, one word with a third of all tokens."""

import collections
import random

from quire.plans import text as T
from quire.plans import weather as W


def weather_line(station, year, month, day, temp):
    usaf, wban = station.split("-")
    return "0000" + usaf + wban + f"{year}{month:02d}{day:02d}1200" + "0" * 60 + f"{temp:+05d}" + "1"


def test_hot_station_results_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        station = "990417-73004" if i % 3 == 0 else f"{rng.randrange(1, 40):06d}-99999"
        rows.append((station, rng.randrange(1990, 1995), rng.randrange(1, 13), rng.randrange(1, 29), rng.randrange(-300, 400)))
    df = spark.createDataFrame([(weather_line(*r),) for r in rows], "value string").repartition(16)
    best = {}
    for s, y, m, d, t in rows:
        key = (-t, f"{y}{m:02d}{d:02d}1200")
        best[s] = min(best.get(s, key), key)
    got = {r.station_id: (r.temperature, r.obs_time) for r in W.hottest_reading_per_station(df).collect()}
    assert got == {s: (-k[0], k[1]) for s, k in best.items()}
    per = collections.defaultdict(list)
    for s, y, m, d, t in rows:
        per[(s, y)].append(t)
    got = {(r.station_id, r.year): (r.temperature, r.readings) for r in W.max_temperature_per_station_year(df).collect()}
    assert got == {k: (max(v), len(v)) for k, v in per.items()}


def test_hot_word_and_hot_file_results_match_brute_force(spark):
    rng = random.Random(5)
    lines = []
    for i in range(3000):
        path = "/c/hot.txt" if i % 3 == 0 else f"/c/f{rng.randrange(50)}.txt"
        words = ["the"] * 3 + [f"w{rng.randrange(200)}" for _ in range(6)]
        lines.append((path, i, " ".join(words)))
    df = spark.createDataFrame(lines, "path string, offset bigint, value string").repartition(16)
    counts = collections.Counter((p.rsplit("/", 1)[1], w) for p, _, v in lines for w in v.split())
    per_file = collections.defaultdict(list)
    for (f, w), c in counts.items():
        per_file[f].append((-c, w))
    want = {(f, i + 1): (w, -c) for f, v in per_file.items() for i, (c, w) in enumerate(sorted(v)[:10])}
    got = {(r.file, r.rank): (r.word, r["count"]) for r in T.top_words_per_file(df).collect()}
    assert got == want
    total = collections.Counter(w for _, _, v in lines for w in v.split())
    assert dict(tuple(r) for r in T.word_count(df).collect()) == dict(total)
