"""Extracting the main text of web pages by consensus of their hosts.

Each page scores its containers by the text they hold outside links and
boilerplate, widens the best one to the whole article around it, and votes for
its path, a list of tags and classes without numbers. Spark adds up the votes of each host, and every page is
read again with its host's winning path; a page without that path uses its
own best container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.texts import map_texts

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>|<[!?/a-z][^<>]*(?:>|\Z)""", re.I | re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
         "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "nav", "ol", "p",
         "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that the start of the same kind ends.
ENDED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"article", "main", "section", "div", "td", "body"}
#: Boilerplate by tag, by role, and by a word in a class or id.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "iframe", "dialog", "menu", "object", "canvas", "audio", "video"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
         "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
         "promoted", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Part of a class or id that tells what stands beside or inside a layout element.
BESIDE = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_][\w-]+")


def _named(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's step in a path, and whether it is marked as boilerplate."""
    found = {name.lower(): a or b or c for name, a, b, c in NAMES.findall(attributes)} if "=" in attributes else {}
    words = set(re.split(r"[^a-z]+", BESIDE.sub("", f"{found.get('class', '')} {found.get('id', '')}".lower())))
    marked = tag not in ("html", "body", "article", "main") and bool(words & MARKS)
    kind = ".".join([tag, *sorted(re.sub(r"[\d/]+", "", x) for x in found.get("class", "").lower().split())])
    return kind, tag in ASIDE or marked or found.get("role", "").lower() in ROLES


def boilerplate(elements: list[tuple[str, bool, tuple[int, ...]]], held: dict[tuple[int, ...], int]) -> set[int]:
    """The numbers of the marked elements that are boilerplate indeed.

    ``elements`` has the tag, the mark, and the numbers of the element and those
    around it; ``held`` has the length of text outside links by such numbers. A
    mark doesn't count on an element that holds the main element, the longest
    article or the title, or most of the text. Beside that article the
    amount of text tells nothing: comments may be longer.
    """
    size: dict[int, int] = defaultdict(int)
    for inside, length in held.items():
        for number in inside:
            size[number] += length
    articles = {n for n, (tag, marked, _) in enumerate(elements) if tag == "article" and not marked and size[n]}
    longest = max(articles, key=lambda n: (size[n], -n), default=None)
    texts = {n for n, (tag, marked, _) in enumerate(elements) if n == longest or tag == "main" and not marked and size[n]}
    spared = {number for n in texts for number in elements[n][2]}
    for tag, marked, inside in elements:
        if tag == "h1" and (not texts or texts.intersection(inside)):
            teaser = longest not in inside and not articles.isdisjoint(inside)
            if not teaser and not any(elements[n][0] == "header" and elements[n][1] for n in inside):  # a site's header has the site's name
                spared.update(inside)
    for n, (_, marked, inside) in enumerate(elements):
        if marked and (longest is None or longest in inside):
            if 2 * size[n] > min((size[i] for i in texts.intersection(inside)), default=sum(held.values())):
                spared.add(n)
    return {n for n, (_, marked, _) in enumerate(elements) if marked} - spared


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The page's blocks of text outside boilerplate: path of open elements, text, and characters of it in links."""
    # Marks are judged when all is read, so each open element has the numbers of the elements that matter for it.
    stack: list[tuple[str, str, tuple[int, ...], bool]] = []  # tag, step, numbers, in a link
    elements: list[tuple[str, bool, tuple[int, ...]]] = []
    held: dict[tuple[int, ...], int] = defaultdict(int)
    found: list[tuple[tuple[str, ...], list[tuple[tuple[int, ...], str, bool]]]] = []
    parts: list[tuple[tuple[int, ...], str, bool]] = []
    at = 0

    def closed() -> None:
        nonlocal parts
        if parts:
            found.append((tuple(x[1] for x in stack if x[0] in BLOCK), parts))
            parts = []

    def text(end: int) -> None:
        if end > at and (parts or not page[at:end].isspace()):
            inside, link = stack[-1][2:] if stack else ((), False)
            parts.append((inside, page[at:end], link))
            if not link:
                held[inside] += len(page[at:end].strip())

    for token in TOKEN.finditer(page):
        text(token.start())
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCK:
            closed()
        elif tag == "br" and parts:
            parts.append(((), " ", False))
        if token[2]:
            if any(x[0] == tag for x in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if tag in BLOCK and any(x[0] == "p" for x in stack):  # a block ends an open paragraph
                while stack.pop()[0] != "p":
                    pass
            if stack and stack[-1][0] in ENDED.get(tag, ()):
                stack.pop()
            step, marked = _named(tag, token[4])
            # A header inside an article holds its title; elsewhere it is the site's.
            if tag == "header" and not any(x[0] in ("article", "main") for x in stack):
                marked = True
            inside, link = stack[-1][2:] if stack else ((), False)
            if marked or tag in ("article", "main", "h1"):
                inside = (*inside, len(elements))
                elements.append((tag, marked, inside))
            stack.append((tag, step, inside, link or tag == "a"))
    text(len(page))
    closed()
    left_out = boilerplate(elements, held)
    kept = []
    for path, parts in found:
        parts = [part for part in parts if left_out.isdisjoint(part[0])]
        if joined := " ".join("".join(html.unescape(raw) for _, raw, _ in parts).split()):
            kept.append((path, joined, sum(len(raw) for _, raw, link in parts if link)))
    return kept


def whole(found: list[tuple[tuple[str, ...], str, int]], path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of all that belongs with the text in a container.

    That is the outermost article or main element around it. Without one, it is
    the container, widened as long as what stands beside it is mostly text
    outside links.
    """
    tags = [step.split(".")[0] for step in path]
    for end, tag in enumerate(tags, 1):
        if tag in ("article", "main"):
            return path[:end]
    for end in range(len(path) - 1, 0, -1):
        if tags[end - 1] in CONTAINERS:
            beside = [(len(text), linked) for where, text, linked in found if where[:end] == path[:end] and where[:len(path)] != path]
            if 2 * sum(linked for _, linked in beside) > sum(length for length, _ in beside):
                break
            path = path[:end]
    return path


def best_container(found: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, int]:
    """The path of the container with the highest score, made whole, and the score; empty without text.

    A block counts fully for the container it stands in and half as much for
    each one further out; an article or main element counts half as much again.
    """
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    for path, text, linked in found:
        value = float(max(0, len(text) - 2 * linked))
        for end in range(len(path), 0, -1):
            tag = path[end - 1].split(".")[0]
            if tag in CONTAINERS:
                scores[path[:end]] += value * (1.5 if tag in ("article", "main") else 1)
                value /= 2
    if not scores:
        return "", 0
    path = max(scores, key=lambda p: (scores[p], -len(p), p))
    return "/".join(whole(found, path)), round(scores[path])


def main_text(page: str, path: str | None) -> str:
    """The blocks inside the given container path, or inside the page's own best one if it has none of it."""
    found = blocks(page)
    for wanted in (path, best_container(found)[0]):
        steps = tuple(wanted.split("/")) if wanted else ()
        if steps and any(where[:len(steps)] == steps for where, _, _ in found):
            steps = whole(found, steps)
            return "\n\n".join(text for where, text, _ in found if where[:len(steps)] == steps)
    return "\n\n".join(text for _, text, _ in found)


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. A null or empty page has an
    empty text. Pages without a host vote together. Repeated rows stay.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    hosted = pages.select(page_id, url, F.col(page).alias("_page"), host.alias("_host"))
    votes = (map_texts(hosted, "_page", ("_host",), lambda: lambda value: best_container(blocks(value)), "path string, score long")
             .where("path != ''").groupBy("_host", "path").agg(F.sum("score").alias("score")))
    winners = votes.groupBy("_host").agg(F.max_by("path", F.struct("score", "path")).alias("_path"))
    schema = f"page_id {dict(pages.dtypes)[page_id]}, url string, text string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(a.as_py() or "", b.as_py()) for a, b in zip(batch["_page"], batch["_path"])]
            yield pa.RecordBatch.from_arrays([batch[page_id], batch[url], pa.array(texts, pa.string())], ["page_id", "url", "text"])
    read_again = hosted.join(winners, "_host", "left").select(page_id, url, "_page", "_path").mapInArrow(read, schema)
    return read_again.withColumn("n_chars", F.length("text").cast("long"))
