"""The main text of web pages, without the templates that their sites repeat.

Every element that holds others is hashed with all it contains. Spark counts on how many
different pages of a host each hash occurs, and elements that a good share of them have are deleted.
Elements that say themselves that they aren't content, by name, class, id or role, go as well.
What is left of the article is the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.shipping import ship_by_value
from quire.llm.urls import host_of
from quire.session import materialize
from quire.sources.tables import read_table

ship_by_value(__name__)

#: An element is part of a template if so many different pages of its host have it, and such a share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.05

_TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

#: Elements without an end tag, and those that don't interrupt a line of text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
#: Elements whose content isn't markup, and those that never hold main text.
RAW = frozenset("script style textarea title xmp noembed noframes iframe".split())
DROPPED = RAW | frozenset("""head nav header footer aside form button select option input template noscript svg math
    canvas object audio video dialog menu""".split())
#: Elements that templates are made of.
CONTAINERS = frozenset("div section nav header footer aside form ul ol dl table figure details menu dialog".split())
MAIN = frozenset(("article", "main"))
#: Elements that may be put around a whole page.
WRAPPERS = frozenset(("form", "div", "section"))
#: Words in an element's class, id or role that mark it as something else than content, and how such words begin.
MARKS = frozenset("""ad ads banner promo menu nav navbar header masthead consent gdpr notice notices alert popup modal
    overlay reply replies respond share sharing social related login search toolbar pager complementary""".split())
#: What the rest of such a class or id may say within an article. With other words it may as well name content.
PLAIN_PARTS = frozenset("""area articles bar block body bottom box button buttons container content form group head holder icons
    inner items left link links list main media more news panel post posts right row section site slot stories top unit widget wrap
    wrapper""".split())
MARK_STEMS = ("advert", "sponsor", "promotion", "navigation", "breadcrumb", "sidebar", "footer", "cookie", "comment", "disqus",
              "recommend", "newsletter", "subscri", "signup", "pagination", "copyright", "disclaimer", "contentinfo")


@dataclass
class Element:
    tag: str
    parent: int
    start: int
    marked: bool
    dropped: bool
    main: bool
    end: int = 0
    chars: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element("", -1, 0, False, False, False)])
    texts: list[tuple[int, str]] = field(default_factory=list)  # (element, text), in page order


def says_no_content(attributes: str, tag: str, in_article: bool) -> bool:
    """Whether an element's attributes hide it or mark it as something else than content.

    Within an article, and for elements within a line of text, a mark has to be all that a name
    says: ``related-posts`` is a mark there, ``related-events`` isn't. An article is marked only as a comment.
    """
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id", "role"):
            for words in (re.split(r"[_:-]+", label) for label in value.split()):
                if tag in MAIN:
                    if tag == "article" and {"comment", "reply"} & set(words[:2]):
                        return True
                elif any(word.startswith(MARK_STEMS) and not word.startswith("commentar") for word in words):
                    return True
                elif in_article or tag in INLINE:
                    if MARKS & set(words) and all(word in MARKS or word in PLAIN_PARTS or word.isdigit() for word in words):
                        return True
                elif MARKS & set(words):
                    return True
        if tag not in MAIN and (name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", "")):
            return True
    return False


def parse(source: str) -> Page:
    """Read a page's elements and texts; end tags that are missing or too many are tolerated."""
    page, stack, at = Page(), [0], 0
    elements, texts = page.elements, page.texts
    opened: Counter[str] = Counter()
    # No tag ends after the last bracket, so none is looked for there; only a comment may stay open.
    last_bracket = source.rfind(">") + 1
    open_comment = source.find("<!--", last_bracket)
    source = source if open_comment < 0 else source[:open_comment]
    while tag := _TAG.search(source, at, last_bracket):
        if tag.start() > at:
            texts.append((stack[-1], source[at:tag.start()]))
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            texts.append((stack[-1], " "))
        if tag[1] or tag[4]:
            for depth in range(len(stack) - 1, 0, -1) if opened[name] else ():
                if elements[stack[depth]].tag == name:
                    for open_one in stack[depth:]:
                        elements[open_one].end = at
                        opened[elements[open_one].tag] -= 1
                    del stack[depth:]
                    break
                if name in INLINE and elements[stack[depth]].tag not in INLINE:
                    break
            continue
        attributes = tag[3] or tag[6] or ""
        last = elements[stack[-1]].tag
        if last == "p" and name not in INLINE and name not in VOID or last == name and name in ("li", "dt", "dd"):
            elements[stack.pop()].end = tag.start()
            opened[last] -= 1
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}", re.I).search(source, at)
            at = end.start() if end else len(source)
            continue
        if name in VOID or name in INLINE and not attributes:
            continue
        above = elements[stack[-1]]
        main = name in MAIN
        marked = name in DROPPED or bool(attributes) and name not in ("html", "body") and says_no_content(attributes, name, above.main)
        elements.append(Element(name, stack[-1], tag.start(), marked, above.dropped or marked, above.main or main))
        stack.append(len(elements) - 1)
        opened[name] += 1
    texts.append((stack[-1], source[at:]))
    for open_one in stack:
        elements[open_one].end = len(source)
    for element, text in texts:
        elements[element].chars += len(text)
    for element in reversed(elements[1:]):
        elements[element.parent].chars += element.chars
    while release_content(page):
        pass
    return page


def release_content(page: Page) -> bool:
    """Take back the marks around the page's article, if one was dropped that is longer than all that is left.

    On a page without an article that has no text left, the longest marked wrapper is taken back.
    """
    elements = page.elements
    kept = sum(len(text) for e, text in page.texts if not elements[e].dropped and not text.isspace())
    inner = [n for n, e in enumerate(elements) if e.dropped and e.tag in MAIN]
    if not kept and not any(e.tag in MAIN for e in elements):
        inner = [n for n, e in enumerate(elements) if e.marked and e.tag in WRAPPERS and not elements[e.parent].dropped]
    number = max(inner, key=lambda n: elements[n].chars, default=0)
    if not number or elements[number].chars <= kept:
        return False
    while number > 0:
        elements[number].marked = False
        number = elements[number].parent
    for element in elements[1:]:
        element.dropped = element.marked or elements[element.parent].dropped
    return True


def template_parts(source: str, page: Page) -> Iterator[tuple[int, int]]:
    """(element, hash) of all elements that may belong to a template.

    Not the article itself, nor anything around it, nor an element with half of its text. A page
    without an article counts as one from start to end.
    """
    elements = page.elements
    around = set()
    for number, element in enumerate(elements):
        if element.tag in MAIN:
            while number > 0 and number not in around:
                around.add(number)
                number = elements[number].parent
    article = max((e.chars for e in elements if e.tag in MAIN), default=None)
    whole = article is None
    if whole:
        article = sum(len(text) for e, text in page.texts if not elements[e].dropped)
    # An element's hash is that of its source with the hashes of the elements within it in their place.
    inner: list[list[tuple[int, int, bytes]]] = [[] for _ in elements]
    for number in range(len(elements) - 1, 0, -1):
        element, at, told = elements[number], elements[number].start, blake2b(digest_size=8)
        for start, end, part in reversed(inner[number]):
            told.update(source[at:start].encode("utf-8", "surrogatepass") + b"\0" + part)
            at = end
        told.update(source[at:element.end].encode("utf-8", "surrogatepass"))
        inner[number] = []
        inner[element.parent].append((element.start, element.end, told.digest()))
        if element.tag in CONTAINERS and number not in around and not ((element.main or whole) and 2 * element.chars >= article):
            yield number, int.from_bytes(told.digest(), "big", signed=True)


def main_text(source: str, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The article's text without template elements; blocks are joined by one space.

    A page without an article counts as one from start to end.
    """
    page = parse(source)
    elements = page.elements
    if template:
        deleted = {number for number, part in template_parts(source, page) if part in template}
        for number, element in enumerate(elements):
            element.dropped |= number in deleted or element.parent in deleted
            if element.dropped:
                deleted.add(number)
    kept = [(elements[e].main, text) for e, text in page.texts if not elements[e].dropped]
    only_main = any(main and not text.isspace() for main, text in kept)
    return " ".join(html.unescape("\0".join(text for main, text in kept if main or not only_main)).replace("\0", "").split())


def content_hash(page: Page) -> int:
    """A hash of the text in the longest article, or in what holds half of the text on a page without one."""
    elements = page.elements
    kept = [(e, text) for e, text in page.texts if not elements[e].dropped]
    core = max((n for n, e in enumerate(elements) if e.tag in MAIN), key=lambda n: elements[n].chars, default=0)
    if not core:
        half = sum(len(text) for _, text in kept) / 2
        core = max(n for n, e in enumerate(elements) if n == 0 or not e.dropped and e.chars > half)
    inside = {core}
    for number, element in enumerate(elements):
        if element.parent in inside:
            inside.add(number)
    text = " ".join("".join(text for e, text in kept if e in inside).split())
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def page_hashes(sources: pa.Array) -> pa.Array:
    """Of each page the hash of its content and those of the elements that may belong to a template."""
    found = []
    for source in sources.to_pylist():
        page = parse(source or "")
        found.append({"content": content_hash(page), "parts": sorted({part for _, part in template_parts(source or "", page)})})
    return pa.array(found, pa.struct([("content", pa.int64()), ("parts", pa.list_(pa.int64()))]))


def main_texts(sources: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(s, set(t or ())) if s else "" for s, t in zip(sources.to_pylist(), templates.to_pylist())],
                    pa.string())


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", least_pages: int = LEAST_PAGES,
            least_share: float = LEAST_SHARE) -> DataFrame:
    """Extract every page's main text.

    Returns ``page`` (the whole input row as a struct) and ``text``; null and empty pages have an
    empty one. Pages without an address form one host. Pages with the same content count as one page,
    so copying doesn't turn an article into a template. Only hashes are shuffled for the counts;
    pages meet the hashes to delete by a hash of their own.
    """
    source = F.col(html_col).cast("string")
    host = F.xxhash64(host_of(F.col(url_col).cast("string")))
    rows = pages.select(F.struct("*").alias("page"), source.alias("source"), F.xxhash64(host, source).alias("key"), host.alias("host"))
    hashes = F.arrow_udf(page_hashes, "content bigint, parts array<bigint>")
    hashed = rows.select("host", "key", hashes("source").alias("found")).select("host", "key", "found.content", "found.parts")
    hashed = materialize(hashed.distinct(), "page-parts")
    parts = hashed.select("host", "key", "content", F.explode("parts").alias("part"))
    hosts = hashed.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counts = parts.select("host", "part", "content").distinct().groupBy("host", "part").agg(F.count("*").alias("n"))
    shared = counts.where(F.col("n") >= least_pages).join(hosts, "host").where(F.col("n") >= least_share * F.col("pages")).select("host", "part")
    # A page has as many of them as it has elements, at most.
    templates = parts.join(shared, ["host", "part"]).groupBy("key").agg(F.collect_set("part").alias("parts"))
    text = F.arrow_udf(main_texts, "string")
    return rows.join(templates, "key", "left").select("page", text("source", "parts").alias("text"))


def main_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract(read_table(spark, tables_dir, "pages"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))
