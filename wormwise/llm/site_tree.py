"""Main text of web pages, found with one style tree per site.

The pages of a host are merged into a tree of their element paths. A branch
that looks and reads alike on most pages of its site (little entropy in the
order of its children and in its texts) is presentation, not content, and is
cut from every page. Elements that state their role, such as a menu, an advert
or the article itself, need no statistics. One that looks like noise but holds
the article is only a wrapper.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wormwise.llm.common import join_lookup
from wormwise.storage import materialize

#: Branches below this importance are cut; 0: the same on every page, 1: different on each.
LEAST_IMPORTANCE = 0.35
#: A branch found on fewer pages of its site tells nothing yet.
FEWEST_PAGES = 4
#: Share of the content in a branch's importance; the rest is its presentation.
CONTENT_SHARE = 0.7

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open one of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that never hold the main text.
NOISE_TAGS = {"nav", "footer", "aside", "head", "button", "select", "dialog", "menu", "svg", "object", "audio", "video", "canvas",
              "label", "legend", "datalist", "output"} | RAW
#: Words in a class, id or role that tell such an element, if it does not hold the article.
NOISE_WORDS = re.compile(
    r"(ad|ads|adv|advert\w*|adsense|sponsor\w*|promo\w*|banner\w*|cookie\w*|consent|gdpr|notice\w*|alert|popup|modal|overlay|newsletter"
    r"|subscri\w*|signup|login|sidebar\w*|complementary|menu\w*|nav\w*|breadcrumb\w*|pagination|pager|toolbar|footer\w*|contentinfo"
    r"|comment\w*|disqus|repl(y|ies)|respond|social|shar(e|ing)|related|recommend\w*|widget\w*|search|hidden)")
COMMENT_WORDS = re.compile(r"(comment\w*|disqus|repl(y|ies)|respond|sidebar\w*|complementary)")
#: Words of elements that may hold the main text, whatever else their names say.
CONTENT_WORDS = re.compile(r"(content\w*|main\w*|post|entry|story|text|body|page|site|wrap\w*|container|layout|inner|outer)")
#: Names that tell what stands beside the element or in it, not what it is.
_BESIDE = re.compile(r"(?<!\S)(?:has|with|no|without)[-_]\S*")
HEADER_WORDS = re.compile(r"(header\w*|masthead|topbar)")
#: Elements judged with the branch around them.
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "td", "th", "tr", "tbody", "figcaption"} | INLINE


class Element(NamedTuple):
    tag: str
    branch: int  # index of the branch that it belongs to
    noise: bool
    main: int  # 2 within an article, 1 within other main content
    silent: bool = False  # noise whatever it holds
    doubt: int = 0  # the innermost element around it that looks like noise by a word, or is a form or header
    core: int | None = None  # within an article or main element: the innermost such element around that


class Page(NamedTuple):
    blocks: list[tuple[str, int, int]]  # text, branch, main
    branches: list[tuple[int, int]]  # parent branch, hash of the path
    children: list[list[str]]  # tags below each branch, in order


class Doubt:
    """An element that looks like noise, and how much text it holds: all, and that of articles and main elements that begin in it."""

    def __init__(self, above: int, place: int, may_hold: bool, inside: bool):
        self.above, self.place, self.may_hold, self.inside = above, place, may_hold, inside  # inside: an article or main element is around it
        self.all = self.core = 0


def read_page(html: str) -> Page:
    """Text blocks outside of noise elements, and the branches they stand in."""
    page, spared = _read(html, frozenset())
    return _read(html, spared)[0] if spared else page


def _read(html: str, spared: frozenset[int]) -> tuple[Page, frozenset[int]]:
    """The page, and the places of elements that look like noise but hold its article, or else its main text."""
    page = Page([], [(-1, 0)], [[]])
    doubts = [Doubt(0, -1, True, False)]  # the first is the page itself
    stack = [Element("", 0, False, 0)]
    text: list[str] = []
    at = 0

    def end_block() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            text.clear()
            if words and not stack[-1].silent:
                doubts[stack[-1].doubt].all += len(words)
                if stack[-1].doubt == stack[-1].core:  # comments within an article are no part of it
                    doubts[stack[-1].doubt].core += len(words)
            if words and not stack[-1].noise:
                page.blocks.append((words, stack[-1].branch, stack[-1].main))

    for m in _MARKUP.finditer(html):
        if m.start() < at:
            continue
        text.append(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            text.append(" ")
        if m[1]:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        if tag in RAW:
            # The content may hold what looks like markup, so it ends at its own end tag only.
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in INLINE:
            closing = {"p"} | ENDS.get(tag, set())
            while len(stack) > 1 and (stack[-1].tag in closing or stack[-1].tag in INLINE and any(e.tag in closing for e in stack[-4:])):
                stack.pop()
        above = stack[-1]
        page.children[above.branch].append(tag)
        if tag in VOID or tag in INLINE and not m[3]:
            if tag not in VOID:
                stack.append(above._replace(tag=tag))
            continue
        stack.append(_element(page, above, tag, m[3], m.start(), spared, doubts))
    text.append(html[at:])
    end_block()
    for doubt in reversed(doubts[1:]):
        doubts[doubt.above].all += doubt.all
        doubts[doubt.above].core += doubt.core
    whole = doubts[0]
    return page, frozenset(d.place for d in doubts[1:] if 2 * d.core > whole.core or
                           d.may_hold and 2 * d.all > whole.all and not (d.inside and whole.core))


def _element(page: Page, above: Element, tag: str, attributes: str, place: int, spared: frozenset[int], doubts: list[Doubt]) -> Element:
    named = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    words = re.split(r"[^a-z0-9]+", _BESIDE.sub("", " ".join(named.get(k, "") for k in ("class", "id", "role"))))
    hidden = "hidden" in named or named.get("aria-hidden") == "true"
    silent = above.silent or tag in NOISE_TAGS or hidden
    noisy = (tag not in ("html", "body", "main", "article") or "comment" in words) and any(NOISE_WORDS.fullmatch(w) for w in words)
    doubt = noisy or tag == "form"
    if not above.main:
        doubt |= tag == "header" or tag not in ("html", "body") and any(HEADER_WORDS.fullmatch(w) for w in words)
    within, core = above.doubt, above.core
    if doubt:
        may_hold = not noisy or any(CONTENT_WORDS.fullmatch(w) for w in words) and not any(COMMENT_WORDS.fullmatch(w) for w in words)
        doubts.append(Doubt(within, place, may_hold, core is not None))
        within = len(doubts) - 1
    elif core is None and (tag in ("article", "main") or "articlebody" in words):
        core = within
    noise = above.noise or silent or doubt and place not in spared
    main = above.main if noise else max(above.main, 2 if tag == "article" or "articlebody" in words else 1 if tag == "main" or "main" in words else 0)
    branch = above.branch
    if not noise and (tag not in TEXT_TAGS or named.get("class") or named.get("id")):
        path = _key(f"{page.branches[branch][1]}/{tag}.{named.get('class', '')}#{re.sub('[0-9]+', '0', named.get('id', ''))}")
        page.branches.append((branch, path))
        page.children.append([])
        branch = len(page.branches) - 1
    return Element(tag, branch, noise, main, silent, within, core)


def _key(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _traits(html: str | None) -> tuple[int, list[tuple[int, bool, int]]]:
    """A hash of the page's texts, and what it adds to its site's tree: for each branch a presentation and its texts, as hashes."""
    page = read_page(html or "")
    found = {(path, False, _key(" ".join(tags))) for (_, path), tags in zip(page.branches, page.children)}
    for words, branch, _ in page.blocks:
        key = _key(words)
        while branch > 0:
            parent, path = page.branches[branch]
            found.add((path, True, key))
            branch = parent
    return _key("\n".join(words for words, *_ in page.blocks)), sorted(found)


def main_text(html: str | None, low: Iterable[int] | None = None) -> str:
    """The page's main text without the branches whose path hashes are in ``low``."""
    page = read_page(html or "")
    low = set() if low is None else set(low)
    cut = [False]
    for parent, path in page.branches[1:]:
        cut.append(cut[parent] or path in low)
    # A page that would lose everything is a copy of its siblings; the tree can't judge it.
    blocks = [b for b in page.blocks if not cut[b[1]]] or page.blocks
    # An article or main element is the main text if it has most of what the tree finds important, and not a teaser beside it.
    size = lambda least: sum(len(words) for words, _, main in blocks if main >= least)
    least = next(main for main in (2, 1, 0) if 2 * size(main) >= size(0) and (size(main) or not main))
    return "\n".join(words for words, _, main in blocks if main >= least)


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def low_branches(pages: DataFrame) -> DataFrame:
    """Rows ``host``, ``path``: branches of little importance, from rows of ``host`` and ``html``.

    With m pages that have the branch, presentation counts as the entropy of
    its child sequences to base m, content as 1 less the mean entropy of its
    texts, where a text on k pages has log k / log m. Pages of a host with the
    same texts, such as one page under several URLs, count once.
    """
    @F.pandas_udf("struct<texts:long,traits:array<struct<path:long,content:boolean,trait:long>>>")
    def traits(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_traits(h) for h in html], columns=["texts", "traits"])

    found = pages.where("host != ''").select("host", traits("html").alias("t")).select("host", "t.*")
    distinct = found.groupBy("host", "texts").agg(F.min("traits").alias("traits"))
    rows = distinct.select("host", F.explode("traits").alias("t")).select("host", "t.*")
    counts = rows.groupBy("host", "path", "content", "trait").agg(F.count("*").alias("n"))
    n, style = F.col("n"), ~F.col("content")
    sums = counts.groupBy("host", "path").agg(
        F.sum(F.when(style, n)).alias("pages"), F.sum(F.when(style, n * F.log(n))).alias("styled"),
        F.coalesce(F.avg(F.when(~style, F.log(n))), F.lit(0.0)).alias("shared"))
    scale = F.log("pages")
    importance = (1 - CONTENT_SHARE) * (1 - F.col("styled") / F.col("pages") / scale) + CONTENT_SHARE * (1 - F.col("shared") / scale)
    return sums.where((F.col("pages") >= FEWEST_PAGES) & (importance < LEAST_IMPORTANCE)).select("host", "path")


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of each row in a column ``text``, which replaces one of that name.

    Blocks are joined by a line break. Null and empty pages give an empty
    text; pages without a host are read without a site tree. Repeated rows
    are kept and count as one page of their site. An empty table gives no rows.
    """
    @F.pandas_udf("string")
    def text(html: pd.Series, low: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, own) for h, own in zip(html, low)], dtype=object)

    low = materialize(low_branches(pages.select(_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))))
    by_host = low.groupBy("host").agg(F.collect_list("path").alias("low"))
    rows = pages.select(F.struct("*").alias("row"), _host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    found = join_lookup(rows, by_host, "host", low.count())
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c != "text"]
    return found.select(*kept, text("html", "low").alias("text"))
