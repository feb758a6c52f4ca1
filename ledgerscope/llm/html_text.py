"""Main text of web pages, by a vote of each host's pages on where their articles are.

Every page scores its containers by the running text they hold and votes for the path of its best one.
Paths are generalised (tag and first class, digits as #), so the pages of a host agree on them.  The
path with the most votes of a host then says which container to read on all of its pages; a page
without that container keeps its own choice.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerscope.llm.tables import read_table, settled
from ledgerscope.llm.urls import url_parts
from ledgerscope.operators.temporal import bounded_broadcast

# Comments and elements whose content is not markup, then tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements that can hold an article, that never belong to one, and that only end a block of text.
_CONTAINERS = frozenset("main article section div td".split())
_ASIDE = frozenset("head dialog button select".split())
# Elements that stand beside an article, but can also wrap a whole page or lack their end.
_BESIDE = frozenset("nav header footer aside form menu".split())
_BLOCKS = frozenset("html body p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr blockquote pre figure figcaption hr address".split())
# Names that often mean parts outside the article, but also stand in layout classes around it.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|comments?|replies|disqus"
    r"|sidebar|nav|navigation|navbar|menu|breadcrumbs?|footer|header|masthead|share|social|related|newsletter|subscribe|widget)"
    r"(?=$|[\s_-])", re.IGNORECASE)
# Names such as "has-sidebar" tell what stands beside the article.
_LAYOUT = re.compile(r"(?:^|[\s_-])(?:has|with|no|without)[_-]$", re.IGNORECASE)
# Text under any other suspicious name must be this many times as long as the rest to be the main body.
_PLAINLY_NAMED = 20

# Containers deeper than this count as siblings of the last one.
_MAX_DEPTH = 200

# A suspicious word or the number of an element beside the article, and whether it names the container itself, not its layout.
Mark = tuple[str, bool]

Block = tuple[tuple[str, ...], str, int]


def _step(tag: str, names: dict[str, str]) -> str:
    classes = names.get("class", "").split()
    return re.sub(r"\d+", "#", f"{tag}.{classes[0]}" if classes else tag)


def _main_marks(running: dict[frozenset[Mark], int]) -> set[Mark]:
    """The marks that the main body of running text stands under, from the length of the text by its marks.

    Text under marks belongs to the main body if it outweighs all that does so far.
    """
    clear: set[Mark] = set()
    while True:
        sizes: dict[frozenset[Mark], int] = defaultdict(int)
        for marks, size in running.items():
            sizes[marks - clear] += size
        main = sizes.pop(frozenset(), 0)
        weighed = {marks: size / _PLAINLY_NAMED ** sum(plain for _, plain in marks) for marks, size in sizes.items()}
        best = min(weighed, key=lambda m: (-weighed[m], sorted(m)), default=None)
        if best is None or weighed[best] <= main:
            return clear
        clear |= best


def page_blocks(html: str) -> list[Block]:
    """The blocks of text outside menus, adverts and the like, in order: container path, text and the
    number of its characters inside links.

    Text under a merely suspicious name is left out unless it is the page's main body of running text.
    What is left out stands as a block without text.
    """
    stack, text, linked, in_link = [("", "page", False, frozenset())], [], 0, False
    found: list[tuple[Block, frozenset[Mark]]] = []
    tables: list[int] = []

    def end_block() -> None:
        nonlocal linked
        words = " ".join(unescape("".join(text)).split())
        if words:
            path = tuple(step for _, step, _, _ in stack)
            found.append(((path, "", 0) if stack[-1][2] else (path, words, linked), stack[-1][3]))
        text.clear()
        linked = 0

    end = 0
    for tag in _MARKUP.finditer(html):
        if tag.start() > end:
            text.append(html[end:tag.start()])
            linked += in_link * (tag.start() - end)
        end = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        elif name in ("br", "td", "th", "img"):
            text.append(" ")
        if name in _BLOCKS:
            end_block()
            if name == "table" and not tag[2]:
                tables.append(len(stack))
            elif name == "table" and tables:
                del stack[tables.pop():]
            elif name == "tr" and tables:
                del stack[tables[-1]:]
            elif name == "body" and not tag[2]:
                # A head may lack its end tag.
                stack = stack[:1]
        elif name in _CONTAINERS or name in _ASIDE or name in _BESIDE:
            end_block()
            if not tag[2]:
                if name == "td":
                    # A cell ends where the next one starts.
                    del stack[tables[-1] if tables else len(stack) - (stack[-1][0] == "td"):]
                del stack[_MAX_DEPTH:]
                names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(tag[4])} if tag[4] else {}
                marks = {(m[1].lower(), not _LAYOUT.search(value[:m.start() + 1])) for value in names.values()
                         for m in _ASIDE_NAMES.finditer(value)}
                if name in _BESIDE:
                    marks.add((f"{name} {tag.start()}", True))
                stack.append((name, _step(name, names), name in _ASIDE or stack[-1][2], stack[-1][3] | marks))
            else:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
    text.append(html[end:])
    end_block()
    running: dict[frozenset[Mark], int] = defaultdict(int)
    for (_, words, own), marks in found:
        running[marks] += max(len(words) - 2 * own, 0)
    clear = _main_marks(running) if any(running) else set()
    return [block if marks <= clear else (block[0], "", 0) for block, marks in found]


def best_container(blocks: list[Block]) -> str | None:
    """Path of the container with the article.

    The one with the most running text is found first; what lies deeper inside it counts half per level.
    From there the path climbs to the outermost container that adds running text and is an article, has such
    text of its own or adds no parts that are left out.
    """
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    sizes = [(path, max(len(words) - 2 * linked, 0)) for path, words, linked in blocks if words]
    for path, own in sizes:
        for up in range(min(len(path), 4)):
            scores[path[:len(path) - up]] += own / 2 ** up
    if not scores:
        return None
    best = inner = min(scores, key=lambda p: (-scores[p], p))
    for depth in range(len(inner) - 1, 0, -1):
        outer = inner[:depth]
        added = [path for path, own in sizes if own and path[:depth] == outer and path[:len(best)] != best]
        whole = not any(path[:depth] == outer and path[:len(inner)] != inner for path, words, _ in blocks if not words)
        direct = outer in added
        # The page itself is no container, so it needs both.
        if added and (direct and whole if depth == 1 else direct or whole or re.match(r"article\b", outer[-1])):
            best = outer
    return ">".join(best)


def container_text(blocks: list[Block], path: str | None) -> str:
    """The blocks inside the containers at ``path``, or at the page's best one where it has none there or
    where ``path`` is only a part of that."""
    own = best_container(blocks)
    if path is not None and own is not None and path.startswith(f"{own}>"):
        path = own
    for wanted in (path, own):
        if wanted is not None:
            steps = tuple(wanted.split(">"))
            if inside := [words for at, words, _ in blocks if words and at[:len(steps)] == steps]:
                return "\n".join(inside)
    return ""


def _vote(html: Column) -> Column:
    @pandas_udf("string")
    def vote(pages: pd.Series) -> pd.Series:
        return pd.Series([best_container(page_blocks(page or "")) for page in pages], dtype=object)

    return vote(html)


def _text_at(html: Column, path: Column) -> Column:
    @pandas_udf("string")
    def extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([container_text(page_blocks(h or ""), p) for h, p in zip(pages, paths)], dtype=object)

    return extract(html, path)


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): where most pages of each host have their article; the first in order on a tie."""
    votes = (pages.select(url_parts("url")[0].alias("host"), _vote(F.col("html")).alias("path")).where("path is not null")
             .groupBy("host", "path").agg(F.count("*").alias("votes")))
    return votes.groupBy("host").agg(F.min(F.struct(-F.col("votes"), "path")).getField("path").alias("path"))


def extract_texts(pages: DataFrame) -> DataFrame:
    """Every page's url with its main text and the text's length; empty for a null or textless page."""
    paths = settled(host_paths(pages))
    found = pages.select("page_id", "url", "html", url_parts("url")[0].alias("host")).join(bounded_broadcast(paths), "host", "left")
    return (found.select("page_id", "url", _text_at(F.col("html"), F.col("path")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts_job(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_texts(read_table(spark, base, "pages"))
