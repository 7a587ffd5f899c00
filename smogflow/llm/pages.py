"""Main text of web pages, from the place where most pages of a host keep it.

Each page scores its own containers by the running text they hold.  The best
one votes, as a path of tags and classes without numbers, and the path with
most votes on a host says where to read all its pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from smogflow.llm.common import join_groups, settle

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*)>|<[!?][^<>]*>", re.DOTALL
)
NAMES = re.compile(r"\b(class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements whose content is not text.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "title"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike"
    " strong sub sup time tt u var wbr link meta base".split()
)
EMPTY = {"hr", "input", "area", "col", "embed", "source", "track", "param"}
# Elements, and words in classes and ids, of what stands around an article.
AROUND = {"nav", "footer", "aside", "form", "button", "head", "dialog", "menu"}
AROUND_NAMES = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|banner|breadcrumbs?|com?ment\w*|kom?mentar\w*|cookies?|disqus|footer|menu|modal|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[-_ ])",
    re.IGNORECASE,
)
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre"}
SENTENCE = 80  # characters from which a block counts as running text wherever it stands
BROADCAST_HOSTS = 100_000
MOST_DEEP = 64  # elements nested deeper than this belong to the one around them

Path = tuple[str, ...]


class _Open(NamedTuple):
    """An element that has not ended yet."""

    tag: str
    path: Path
    in_article: bool
    around: bool  # part of what stands around the article


def _opened(tag: str, attributes: str, outer: _Open) -> _Open:
    """The element that begins with this tag inside ``outer``.

    Within an article, headings and sections have ids that say what they are
    about, such as ``related-work``.  There an id counts only if it is no more
    than the name of a surrounding, and headings and paragraphs always stay.
    """
    found = [(kind.lower(), "".join(value)) for kind, *value in NAMES.findall(attributes)]
    names = " ".join(value for _, value in found)
    in_article = outer.in_article or tag in ("article", "main")
    if tag in ("html", "body", "article", "main") or (outer.in_article and tag in PARAGRAPHS):
        named = False
    elif outer.in_article:
        named = any(AROUND_NAMES.fullmatch(v) if kind == "id" else AROUND_NAMES.search(v) for kind, v in found)
    else:
        named = bool(AROUND_NAMES.search(names))
    around = outer.around or tag in AROUND or (tag == "header" and not in_article) or named
    general = ".".join([tag, *sorted(re.sub(r"\d+", "#", names).split())])
    return _Open(tag, (*outer.path, general), in_article, around)


def text_blocks(html: str) -> list[tuple[Path, str, float]]:
    """Blocks of a page outside its surroundings: path, text and the share of it that is no link."""
    blocks: list[tuple[Path, str, float]] = []
    stack = [_Open("", (), False, False)]
    words: list[str] = []
    linked, in_link, at, too_deep = 0, False, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(words)).split())
        if text and not stack[-1].around:
            blocks.append((stack[-1].path, text, 1 - min(1.0, linked / len(text))))
        words.clear()
        linked = 0

    while match := TOKEN.search(html, at):
        piece = html[at : match.start()]
        words.append(piece)
        linked += len(piece) * in_link
        at = match.end()
        if not match[2]:
            continue
        closing, tag = bool(match[1]), match[2].lower()
        if tag in SILENT and not closing:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            in_link = not closing
        elif tag in INLINE:
            if tag == "br":
                words.append(" ")
        else:
            close_block()
            if closing and too_deep:
                too_deep -= 1
            elif closing:
                depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag), len(stack))
                del stack[depth:]
            elif tag not in EMPTY and not match[3].endswith("/"):
                if stack[-1].tag == "p":  # a paragraph ends where another block begins
                    stack.pop()
                if len(stack) > MOST_DEEP:
                    too_deep += 1
                else:
                    stack.append(_opened(tag, match[3], stack[-1]))
    words.append(html[at:])
    close_block()
    return blocks


def best_container(html: str | None) -> tuple[str, float]:
    """The container with most running text, and its score.

    Blocks count in full for their container and less for those around it,
    which finds the heart of the article; its other parts are then taken in.
    """
    scores: dict[Path, float] = defaultdict(float)
    blocks = text_blocks(html or "")
    for path, text, free in blocks:
        inner = path[:-1] if path and _tag(path[-1]) in PARAGRAPHS else path
        for up, share in enumerate((1, 0.5, 0.25)):
            if len(inner) >= up:
                scores[inner[: len(inner) - up]] += len(text) * free * share
    if not scores:
        return "", 0.0
    path, score = max(scores.items(), key=lambda item: (item[1], len(item[0]), item[0]))
    return " ".join(_whole_article(blocks, path)), score


def _tag(name: str) -> str:
    return name.split(".")[0]


def _whole_article(blocks: list[tuple[Path, str, float]], path: Path) -> Path:
    """``path`` or the container around it up to which mostly running text is added.

    Within an article element its outermost container is taken even if it adds
    nothing, so pages with and without an introduction agree on the place.
    """
    for depth in range(len(path) - 1, -1, -1):
        outer, added, running = path[:depth], 0, 0
        in_article = any(_tag(name) in ("article", "main") for name in outer)
        for at, text, free in blocks:
            if at[:depth] == outer and at[: len(path)] != path:
                added += len(text)
                tag = _tag(at[-1]) if at else ""
                # Short paragraphs outside an article are often notices of the site.
                if free > 0.5 and (len(text) >= SENTENCE or tag == "h1" or (in_article and tag in PARAGRAPHS)):
                    running += len(text)
        if 2 * running < added:
            break
        if added or in_article:
            path = outer
    return path


def text_below(html: str | None, path: str | None) -> str:
    """The blocks below ``path``; where a page has no such place, those of its own best container."""
    blocks = text_blocks(html or "")
    for place in (path, best_container(html)[0]):
        if place is not None:
            wanted = tuple(place.split())
            found = [text for at, text, _ in blocks if at[: len(wanted)] == wanted]
            if found:
                return "\n".join(found)
    return ""


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of all ``pages`` (``page_id``, ``url``, ``html``): these ids with ``text`` and ``n_chars``.

    White space within a block is one space, blocks are joined by a newline.
    A null or empty page has an empty text.  Pages without a host in their url
    vote together.  Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    @F.pandas_udf("path string, score double")
    def container(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_container(h) for h in html], columns=["path", "score"])

    votes = pages.select("host", container("html").alias("best")).groupBy("host", "best.path")
    votes = settle(votes.agg(F.count("*").alias("votes"), F.sum("best.score").alias("score")))
    ranked = Window.partitionBy("host").orderBy(F.col("path") == "", F.desc("votes"), F.desc("score"), "path")
    winners = votes.withColumn("rank", F.row_number().over(ranked)).filter("rank = 1").select("host", "path")
    winners = settle(winners.join(votes.groupBy("host").agg(F.sum("votes").alias("n")), "host"))
    if winners.count() <= BROADCAST_HOSTS:
        placed = pages.join(F.broadcast(winners), "host")
    else:
        placed = join_groups(pages, winners, "host", "n", pages.count())

    @F.pandas_udf("string")
    def read(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([text_below(h, p) for h, p in zip(html, path)], dtype=object)

    texts = placed.select("page_id", "url", read("html", "path").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
