"""The page and vector jobs against brute-force versions; all pages and addresses are made up."""

import hashlib
import time

import numpy as np
from pyspark.sql import functions as F

from quire.llm import archives, neighbours, templates, urls


def test_main_text_drops_what_is_no_content():
    page = """<!DOCTYPE html><title>t</title><body><nav>menu</nav><div class="cookie-note">accept</div>
      <main><article class="post"><h1>A&amp;B</h1><p>one <b>t</b>wo<br>three<p class="advert">buy<p>x &lt; y
      <script>var a = "</p>";</script><!-- <p>no</p> --><form><input>send</form><aside>side</aside>
      <section id="comments"><p>first!</p></section></article></main><footer>end</footer>"""
    assert templates.main_text(page) == "A&B one two three x < y"
    assert templates.main_text("plain &copy; text") == "plain © text"
    assert templates.main_text("<div><p>a</div></p></b><p title='>'>b") == "a b"


def test_marks_around_the_article_do_not_drop_it():
    for start, end in (("<form>", "</form>"), ("<div class='header-fixed'>", "</div>"), ("<form><div class='nav-open'>", "</div></form>")):
        assert templates.main_text(f"<body>{start}<nav>menu</nav><article><p>the story</p></article>{end}") == "the story"
        assert templates.main_text(f"<body>{start}<nav>menu</nav><p>the story</p>{end}") == "the story"
    assert templates.main_text("<p>the whole story</p><aside><article>another</article></aside>") == "the whole story"
    assert templates.main_text("<article>the story</article><div id='comments'><article>nice</article></div>") == "the story"


def test_reader_comments_go_and_named_content_stays():
    page = """<article><p>The <span class="search-term">query</span> at a <b class="share-price">low</b> price</p><div class="related-events">fair</div>
      <div class="commentary">so they say</div><div class="related-posts">other</div><a class="share">tell</a></article>
      <article class="comment">first</article><article id="div-comment-7" class="odd">second</article>"""
    assert templates.main_text(page) == "The query at a low price fair so they say"


def test_odd_pages_take_no_longer_than_others():
    # Ten million characters each: no bracket ever closes, elements never end, or the wrong ones do.
    for page in ("<a " * 3_300_000, "<p>" + "<b '" * 2_500_000, "<div>" * 200_000 + "</p>" * 200_000, "<!-- " * 2_000_000):
        began = time.monotonic()
        parsed = templates.parse(page)
        list(templates.template_parts(page, parsed))
        assert time.monotonic() - began < 30


def test_repeated_parts_of_a_host_are_deleted(spark):
    box = "<div><p>Read our terms</p></div>"
    rows = [(k, f"http://a.example.org/{k}", f"<article>{box}<p>story {k} is long enough to be the text</p></article>") for k in range(6)]
    rows += [(9, "http://b.example.org/", rows[0][2]), (10, None, None), (11, "x", "")]
    rows += [(20 + k, "http://c.example.org/", "<div><p>the same page each time</p></div>") for k in range(9)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS text", "2 AS key", "3 AS part")
    got = {r.page.page_id: r.text for r in templates.extract(pages).collect()}
    assert got[3] == "story 3 is long enough to be the text" and got[9].startswith("Read our terms story 0")
    assert got[10] == got[11] == "" and got[25] == "the same page each time" and len(got) == len(rows)


def test_content_that_some_pages_of_a_host_share_stays(spark):
    story = "<div><p>a long story that was copied with another date</p></div>"
    table = "<table><tr><td>some figures</table>"
    rows = [(k, "http://a.example.org/", f"<body><p>day {k}</p>{story}") for k in range(6)]
    rows += [(10 + k, "http://b.example.org/", f"<p>day {k}</p><article>{table}<p>the same long text in every copy</article>") for k in range(6)]
    rows += [(100 + k, "http://c.example.org/", f"<article>{table * (k < 6)}<p>story {k} is long enough to be the text</article>") for k in range(200)]
    got = {r.page.page_id: r.text for r in templates.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[3] == "day 3 a long story that was copied with another date"
    assert got[12] == "some figures the same long text in every copy"
    assert got[104] == "some figures story 4 is long enough to be the text"


def test_url_rules_and_terms(spark):
    rows = {"http://Sub.Example.NET/en/1?x": ("example.net/en/", "allow"), "http://x.net/a": ("net/", "block"), "http://x.net": (None, "allow"),
            "http://example.com/de/": ("example.com/de/", "block"), "http://notexample.com/de/": (None, "allow"),
            "http://my-casino.example.com/": (None, "block"), "http://casinoville.example.com/": (None, "allow"),
            "http://a.com/free": (None, "allow"), "http://a.com/free/free": (None, "allow"), "http://a.com/free/bonus": (None, "block"),
            "mailto:x": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u,) for u in rows], "url string").selectExpr("*", "1 AS host", "2 AS verdict")
    found = {r.page.url: r for r in urls.judge_urls(pages).collect()}
    assert {u: (r.rule, r.verdict) for u, r in found.items()} == rows
    assert (found["http://Sub.Example.NET/en/1?x"].host, found["http://Sub.Example.NET/en/1?x"].path) == ("sub.example.net", "/en/1")


def test_archives_are_a_round_trip(spark, tmp_path):
    long = "<p>é " + "x" * 200
    rows = [(5, "http://a b/%20", long), (2, "u", long), (7, None, long), (1, "u", "short"), (3, "u", "short"), (4, "u", None), (6, "u\r\nX: y", "a\r\n\r\nb" * 40)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = archives.write_archives(pages, str(tmp_path / "warc"))
    got = {r.page_id: r for r in archives.read_records(index).collect()}
    assert {i: r.url for i, r in got.items()} == {i: u for i, u, _ in rows}
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = i in (5, 7)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to, got[i].payload) == (("revisit", 2, None) if revisit else ("response", None, html or ""))
    assert archives.read_records(index.where("page_id = 6")).count() == 1


def test_near_reads_are_coalesced():
    ranges = [(0, 10), (20, 10), (10 << 20, 5), ((10 << 20) + 5, 5)]
    assert list(archives.coalesced(ranges)) == [ranges[:2], ranges[2:]]


def test_near_vectors_match_brute_force(spark, monkeypatch):
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + random.normal(size=8) * (0.1 + 0.05 * (i % 5))).tolist()) for i in range(150)]
    rows += [(200, rows[0][1]), (201, [0.0] * 8), (202, None), (203, [1.0, None] + [0.0] * 6), (204, [float("nan")] * 8), (205, []), (206, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS unit", "2 AS id")
    usable = [(i, np.array(v) / np.linalg.norm(v)) for i, v in rows if i < 201 or i == 206]
    links = {i: {j for j, w in usable if j != i and v @ w >= 0.9} for i, v in usable}
    want = {}
    for i, _ in rows:
        found, new = {i}, {i}
        while new:
            new = set().union(*(links.get(j, set()) for j in new)) - found
            found |= new
        want[i] = (len(links.get(i, ())), min(found))
    for cell_rows, block_rows in ((8192, 16384), (20, 16)):
        monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
        monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
        assert {r.id: (r.n_links, r.component_id) for r in neighbours.near_vectors(vectors).collect()} == want
    assert neighbours.near_vectors(vectors.limit(0)).count() == 0


def test_vectors_are_stored_once_however_many_cells_they_reach(spark, monkeypatch):
    stored = []
    write = neighbours.materialize
    monkeypatch.setattr(neighbours, "materialize", lambda df, name: stored.append(write(df, name)) or stored[-1])
    monkeypatch.setattr(neighbours, "CELL_ROWS", 20)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(400, 32)))]
    assert neighbours.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).count() == 400
    written = sum(df.select(F.coalesce(F.sum(F.octet_length(c)), F.lit(0))).first()[0] for df in stored for c, kind in df.dtypes if kind == "binary")
    assert 400 * 32 * 8 <= written < 2 * 400 * 32 * 8


def test_vectors_that_share_an_id_or_have_none(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [0.0, 1.0, 0.1]), (3, [1.0, 0.1, 0.0]), (3, [1.0, 0.1, 0.0]),
            (None, [0.0, 0.0, 1.0]), (None, [0.0, 0.0, 2.0]), (None, [-1.0, 0.1, 0.0]), (4, [-1.0, 0.0, 0.0]), (None, None)]
    got = neighbours.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert sorted(map(str, got)) == sorted(f"Row(id={i}, n_links={n}, component_id={c})" for i, n, c in [
        (1, 2, 1), (1, 1, 1), (2, 1, 1), (3, 2, 1), (3, 2, 1), (None, 1, None), (None, 1, None), (None, 1, 4), (4, 1, 4), (None, 0, None)])


def test_empty_tables_and_repeated_rows_of_pages(spark, tmp_path):
    rows = [(1, "http://a.example.org/", "<p>" + "same " * 40)] * 3 + [(None, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert templates.extract(pages.limit(0)).count() == 0 and urls.judge_urls(pages.limit(0)).count() == 0
    assert archives.read_records(archives.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0
    assert sorted(r.text for r in templates.extract(pages).collect()) == [""] + [" ".join(["same"] * 40)] * 3
    assert urls.judge_urls(pages).count() == 4
    records = archives.read_records(archives.write_archives(pages, str(tmp_path / "repeated"))).collect()
    assert [r.record_type for r in records] == ["response"] * 4 and sorted(len(r.payload) for r in records) == [0, 203, 203, 203]
