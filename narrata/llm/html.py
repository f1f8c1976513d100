"""The main text of web pages, from flat text blocks and a small decision tree."""

from __future__ import annotations

import csv
import html
import io
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|title|select)\b[^>]*(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<more>(?>[^'\">]|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][\w:-]*)[^>]*(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
# Elements that stay within a line of text; all others begin a new block.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements whose start ends an open paragraph.
_ENDS_PARAGRAPH = _HEADINGS | set(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header hgroup hr li "
    "main menu nav ol p pre search section summary table ul".split()
)
# Elements around menus, notices and the like, and whole names of such parts in class, id and role, without hyphens.
_SURROUNDING = set("nav header footer aside form menu dialog button fieldset".split())
_NAMES = set(
    "ad ads adv advert advertisement adverts advertising banner breadcrumb breadcrumbs captcha comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr header login menu modal nav navbar navigation "
    "newsletter notice notices overlay pagination popup promo promoted promotion related replies reply responses search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets "
    "adbanner adbox adcontainer adslot adunit adwrapper commentform commentlist commentsarea commentssection "
    "cookiebanner cookieconsent cookienotice gdprbanner leftsidebar mainmenu mainnav mainnavigation mobilemenu navbarnav navlinks "
    "navmenu newsletterform newslettersignup pagefooter pageheader postcomments postnavigation primarymenu primarynav relatedarticles "
    "relatedcontent relatedposts rightsidebar sharebar sharebuttons sharelinks sidebarleft sidebarright sitefooter siteheader sitemenu "
    "sitenav sitenavigation skiplink socialicons sociallinks socialmedia socialshare sponsoredcontent topbar topmenu topnav widgetarea".split()
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)

FEATURES = ("words", "links", "before_words", "before_links", "after_words", "after_links", "surrounding", "article", "heading")

#: Labelled blocks: words and link density (percent) of the block, the one
#: before and the one after; whether it stands in a surrounding part of the
#: page, in an article, or is a heading; and whether it is main text.
LABELLED_BLOCKS = """\
words,links,before_words,before_links,after_words,after_links,surrounding,article,heading,main
1,100,0,0,1,100,1,0,0,0
2,100,1,100,1,100,1,0,0,0
1,100,2,100,12,0,1,0,0,0
12,0,1,100,9,0,1,0,0,0
7,0,40,0,0,0,1,0,0,0
25,0,60,0,12,0,1,0,0,0
60,0,30,0,45,0,1,0,0,0
45,5,60,0,20,0,1,1,0,0
14,0,80,0,0,0,1,1,0,0
3,0,1,100,20,0,1,0,1,0
9,0,12,0,80,0,0,1,1,1
5,0,40,0,35,0,0,1,1,1
80,0,9,0,35,0,0,1,0,1
35,3,80,0,2,0,0,1,0,1
2,0,35,0,50,0,0,1,0,1
1,0,60,0,10,0,0,1,0,1
50,10,2,0,0,0,0,1,0,1
20,0,50,0,7,0,0,1,0,1
3,0,0,0,2,0,0,1,0,1
6,100,40,0,50,0,0,1,0,1
9,0,1,100,4,0,0,1,1,1
12,0,2,100,60,0,0,1,1,1
30,0,3,100,12,0,0,1,0,1
4,0,1,100,2,0,0,1,0,1
70,0,1,100,0,0,0,1,0,1
25,2,30,0,3,100,0,1,0,1
2,0,8,0,1,100,0,1,0,1
55,0,12,0,2,100,0,1,0,1
10,0,5,100,4,100,0,1,0,1
6,0,3,0,90,0,0,1,0,1
2,0,3,0,0,0,0,1,0,1
2,0,5,40,0,0,0,1,0,1
1,0,1,0,1,0,0,1,0,1
3,0,2,0,3,100,0,1,0,1
5,20,1,0,2,0,0,1,0,1
2,0,4,100,2,100,0,1,0,1
1,0,9,0,0,0,0,1,0,1
4,0,2,100,0,0,0,1,0,1
3,0,0,0,0,0,0,0,0,1
3,0,1,100,60,0,1,0,0,0
8,0,1,100,70,0,1,0,0,0
20,0,2,0,90,0,1,0,0,0
35,0,35,0,0,0,1,1,0,0
3,100,3,100,3,100,0,1,0,1
4,100,4,100,30,0,0,1,0,1
5,100,50,0,5,100,0,1,0,1
60,2,8,0,45,0,0,0,0,1
50,0,2,0,2,0,0,0,0,1
30,0,1,0,60,0,0,0,0,1
2,0,45,0,60,0,0,0,0,1
45,0,60,2,70,5,0,0,0,1
30,0,45,0,25,0,0,0,0,1
22,5,30,0,3,0,0,0,0,1
8,0,3,100,60,0,0,0,1,1
2,0,3,100,60,0,0,0,1,1
4,0,1,100,35,0,0,0,1,1
6,0,45,0,40,0,0,0,1,1
12,0,45,0,50,0,0,0,0,1
5,0,40,0,38,0,0,0,0,1
50,0,60,0,3,100,0,0,0,1
18,0,17,0,2,100,0,0,0,1
35,8,2,100,4,100,0,0,0,1
70,3,2,100,0,0,0,0,0,1
4,0,2,100,3,100,0,0,0,0
2,100,3,100,2,100,0,0,0,0
3,100,2,100,50,0,0,0,0,0
6,0,3,100,2,100,0,0,0,0
5,0,2,100,0,0,0,0,0,0
9,60,4,100,7,80,0,0,0,0
15,70,9,60,8,90,0,0,0,0
40,80,12,90,10,100,0,0,0,0
3,0,0,0,2,100,0,0,1,0
4,0,3,100,5,100,0,0,1,0
"""


def _surrounds(tag: str, more: str, in_article: bool) -> bool:
    if tag in _SURROUNDING and not (tag == "header" and in_article):
        return True
    if "=" not in more and "hidden" not in more.lower():
        return False
    for name, value in _ATTRIBUTE.findall(more):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" and value != "false" or name == "style" and _NOT_SHOWN.search(value):
            return True
        if name in ("class", "id", "role"):
            names = _NAMES.intersection(value.replace("-", "").replace("_", "").split())
            if names - {"header"} or names and not in_article:
                return True
    return False


def _end_implied(around: list[tuple[str, bool, bool]], tag: str) -> None:
    """Closes the paragraph or list item that the start of ``tag`` ends."""
    if around and around[-1][0] == "p" and tag in _ENDS_PARAGRAPH:
        around.pop()
    if tag == "li":
        for i in range(len(around) - 1, -1, -1):
            if around[i][0] in ("ul", "ol", "menu"):
                break
            if around[i][0] == "li":
                del around[i:]
                break


def text_blocks(page: str | None) -> list[tuple[str, int, int, bool, bool, bool]]:
    """Runs of text between block elements, in page order, without empty ones.

    Each has its text with single spaces, its words, those in links, and
    whether it stands in a surrounding part, in an article, and is a heading.
    """
    blocks: list[tuple[str, int, int, bool, bool, bool]] = []
    held: list[str] = []
    linked = heading = 0
    in_link = False
    around: list[tuple[str, bool, bool]] = []  # open elements: name, surrounding, article

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            _, surrounding, article = around[-1] if around else ("", False, False)
            n = len(text.split())
            blocks.append((text, n, min(n, linked), surrounding, article, bool(heading)))
        held.clear()
        linked = 0

    page = page or ""
    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            run = page[at : m.start()]
            held.append(run)
            if in_link:
                linked += len(run.split())
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            if m["raw"] and m["raw"].lower() in ("title", "textarea", "select"):
                finish()
            continue
        end = bool(m["end"] or m["end2"])
        if tag == "a":
            in_link = not end
        if tag == "br":
            held.append(" ")
        if tag in _INLINE:
            continue
        finish()
        if tag in _HEADINGS:
            heading = not end
        if not end:
            _end_implied(around, tag)
        if tag in _EMPTY or tag in ("html", "body"):
            continue
        if end:
            for i in range(len(around) - 1, -1, -1):
                if around[i][0] == tag:
                    del around[i:]
                    in_link = in_link and tag in ("p", "li")
                    break
        elif not (m["more"] or "").endswith("/"):
            _, surrounding, article = around[-1] if around else ("", False, False)
            article = article or tag in ("article", "main")
            around.append((tag, surrounding or _surrounds(tag, m["more"] or "", article), article))
    held.append(page[at:])
    finish()
    return blocks


def block_features(blocks: list[tuple[str, int, int, bool, bool, bool]]) -> np.ndarray:
    own = np.array([[n, 100 * linked / n] for _, n, linked, *_ in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    place = np.array([b[3:] for b in blocks], float).reshape(-1, 3)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], place])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | float:
    """A binary decision tree by Gini impurity: ``(feature, limit, below, above)`` or a share of ones."""
    if depth == 0 or len(set(y.tolist())) < 2:
        return float(y.mean())
    best = (np.inf, 0, 0.0)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, f] < limit
            impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in (y[low], y[~low]))
            best = min(best, (impurity, f, float(limit)))
    if best[0] == np.inf:
        return float(y.mean())
    low = x[:, best[1]] < best[2]
    return best[1], best[2], grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def train(labelled: str = LABELLED_BLOCKS) -> tuple | float:
    rows = list(csv.DictReader(io.StringIO(labelled)))
    x = np.array([[float(r[f]) for f in FEATURES] for r in rows])
    return grow_tree(x, np.array([float(r["main"]) for r in rows]))


def is_main(tree: tuple | float, features: list[float]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] < tree[1] else tree[3]
    return tree >= 0.5


def main_text(page: str | None, tree: tuple | float) -> str:
    blocks = text_blocks(page)
    return "\n\n".join(b[0] for b, f in zip(blocks, block_features(blocks).tolist()) if is_main(tree, f))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    ``text`` is the page's main text: its blocks with single spaces, joined by
    an empty line. Null, empty and text-free pages give an empty text; repeated
    rows are read each; other columns are ignored.
    """
    tree = train()

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p, tree) for p in batch], dtype=object)

    return pages.select("page_id", "url", texts("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
