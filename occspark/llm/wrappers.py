"""Main text of web pages, by wrappers inferred from pages of the same host.

The wrapper of a host is a regular expression without alternatives over page elements:
elements and text slots in order, some optional, some repeated.  A page is first folded
into such an expression by itself (paragraphs become one repeated group).  Expressions of
the same host are then aligned one after another; what one of them lacks becomes optional,
what one repeats becomes repeated, and a slot keeps only the texts that all pages have in it.

The wrapper shows which element holds the article, and which texts belong to the layout:
those that stay the same on different pages.  Each page gives up the other text in that element.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.llm.tables import read_table
from occspark.llm.urls import url_host
from occspark.sinks.stage import stored

#: Hosts and their layout texts are sent to all tasks up to so many in sum; more are joined by a shuffle.
BROADCAST_HOSTS = 500_000
#: A text belongs to the layout if it stands in the same slot of at least so many different pages, and of all that have the slot.
LAYOUT_PAGES = 3
#: So many layouts are kept apart in a task before they are aligned.
OPEN_LAYOUTS = 2_000
#: Elements that never hold article text, wherever they stand.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head"}
#: Words in a class, id or role that mark an element as no part of the article.
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "footer", "header", "menu",
               "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promotion", "related",
               "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Elements inside a line of text: they neither end a block nor belong to a wrapper.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "meta", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end where the next one begins, or hold nothing.
_OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "br", "hr", "link", "input", "base", "col", "source"}
#: Elements that hold nothing.
_EMPTY = {"br", "hr", "link", "input", "base", "col", "source", "img", "meta", "wbr"}
#: Elements that are a piece of running text.
_PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"""
    r"""|</?[a-z](?:[^>"']|"[^"]*"|'[^']*')*+>|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def is_aside(name: str, labels: set[str]) -> bool:
    """Whether an element is no part of an article.  A paragraph is one unless its labels say nothing else."""
    if name in ASIDE or name in ("html", "body", "main", "article"):
        return name in ASIDE
    return bool(labels) and labels <= ASIDE_WORDS if name in _PARAGRAPHS else bool(labels & ASIDE_WORDS)


def page_tokens(html: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, value): a text, an element left out with all it holds (``aside``), or where a block begins or ends.

    A block that begins is named with its labels.  Inline elements do not cut a text.
    """
    at, texts, skipped, depth = 0, [], None, 0
    for found in _MARKUP.finditer(html):
        if found.start() > at and not skipped:
            texts.append(unescape(html[at:found.start()]))
        at = found.end()
        tag = None if found[1] else _TAG.match(found[0])
        if not tag:
            continue
        name = tag[2].lower()
        if skipped == name == "p" and not tag[1]:
            skipped = None
        if skipped:
            if name == skipped:
                depth += -1 if tag[1] else 1
                skipped = skipped if depth else None
            continue
        labels = set() if tag[1] else {w for m in _LABEL.finditer(found[0]) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())}
        aside = not tag[1] and name not in _EMPTY and is_aside(name, labels)
        if aside:
            skipped, depth = name, 1
        if name in INLINE:
            continue
        if texts:
            yield "text", "".join(texts)
            texts = []
        yield "aside" if aside else "end" if tag[1] else "begin", ".".join([name, *sorted(labels)])
    if at < len(html) and not skipped:
        texts.append(unescape(html[at:]))
    if texts:
        yield "text", "".join(texts)


def text_mark(before: str, text: str) -> str:
    """Stands for a text and the tag before it, white space aside."""
    return blake2b(f"{before} {' '.join(text.split())}".encode(errors="replace"), digest_size=8).hexdigest()


# An expression is a list of [unit, optional, repeated]; a unit is a token or again a list.
# A text slot is ["#", optional, repeated, texts].


class Texts(dict):
    """Marks of the texts that all pages have in a slot, each with some of these pages; ``*`` if other texts were met.

    Slots are alike whatever their texts.
    """

    def __eq__(self, other):
        return isinstance(other, Texts)

    __hash__ = None

    def layout(self) -> list[str]:
        return [mark for mark, pages in self.items() if len(pages) >= LAYOUT_PAGES]


def _pages(found: list[list[str]]) -> list[str]:
    return found[0] if all(f == found[0] for f in found) else sorted(set().union(*found))[:LAYOUT_PAGES]


def texts_of_any(slots: list[Texts]) -> Texts:
    """Texts of one slot that a page repeats."""
    out: dict[str, list] = {}
    for slot in slots:
        for mark, pages in slot.items():
            out[mark] = _pages([out[mark], pages]) if mark in out else pages
    return Texts(out)


def texts_of_all(slots: list[Texts]) -> Texts:
    """Texts of one slot that different pages share."""
    shared = set(slots[0]).intersection(*slots[1:]) - {"*"}
    out = Texts({mark: _pages([slot[mark] for slot in slots]) for mark in sorted(shared)})
    if any(len(slot) > len(shared) for slot in slots):
        out["*"] = []
    return out


def unite(runs: list[list], texts: Callable[[list[Texts]], Texts]) -> list:
    """One expression for several of the same shape."""
    return [[unite([s[0] for s in same], texts) if isinstance(same[0][0], list) else same[0][0], any(s[1] for s in same), any(s[2] for s in same),
             *([texts([s[3] for s in same])] if same[0][0] == "#" else [])] for same in zip(*runs)]


def shape(items: list) -> str:
    """The expression without its texts, as a key."""
    return "[" + ",".join(f"{shape(i[0]) if isinstance(i[0], list) else i[0]}{'?' * i[1]}{'+' * i[2]}" for i in items) + "]"


def fold(items: list, longest: int = 8) -> list:
    """Make each run of equal neighbours, of up to ``longest`` items, one repeated item."""
    for size in range(1, longest + 1):
        out, i = [], 0
        while i < len(items):
            unit, end = items[i:i + size], i + size
            while len(unit) == size and items[end:end + size] == unit:
                end += size
            if end > i + size:
                one = unite([items[k:k + size] for k in range(i, end, size)], texts_of_any)
                out.append([one[0][0], one[0][1], True, *one[0][3:]] if size == 1 else [one, False, True])
                i = end
            else:
                out.append(items[i])
                i += 1
        items = out
    return items


def page_expression(html: str) -> list:
    """The blocks and text slots of one page, folded.  Parts that are no article count as one token."""
    items, before, page = [], "", [blake2b(html.encode(errors="replace"), digest_size=6).hexdigest()]
    for kind, value in page_tokens(html):
        if kind == "text":
            if not value.isspace():
                if not items or items[-1][0] != "#":
                    items.append(["#", False, False, Texts()])
                items[-1][3][text_mark(before, value)] = page
            continue
        before = value
        if kind == "aside":
            items.append([value.split(".")[0] + "-aside", False, False])
        elif value.split(".")[0] not in ("br", "hr") and not (kind == "end" and value in _OPEN_ENDED):
            items.append([("/" if kind == "end" else "") + value, False, False])
    return fold(fold(items))


def align(one: list, other: list) -> list:
    """The expression that fits whatever ``one`` or ``other`` fits, as far as order allows."""
    keys = [[shape([[item[0], False, False]]) for item in items] for items in (one, other)]
    if keys[0] == keys[1]:
        return unite([one, other], texts_of_all)
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        if kind == "equal":
            out += unite([one[a:b], other[c:d]], texts_of_all)
        else:
            # The same group once and repeated is no mismatch but a repetition.
            out += [[x[0], True, *x[2:]] for x in [*one[a:b], *other[c:d]]]
    return fold(out)


def layout_texts(wrapper: list) -> list[str]:
    """Marks of the texts that stay the same on different pages."""
    found = set()
    for unit, _, _, *texts in wrapper:
        found.update(layout_texts(unit) if isinstance(unit, list) else texts[0].layout() if texts else ())
    return sorted(found)


def article_element(wrapper: list) -> str | None:
    """The element whose text is the article: ``article`` or ``main`` if there is one, else that with most slots whose texts differ.

    Of nested elements the outermost below the body counts, since parts that do not
    belong to the article are left out anyway.
    """
    slots: dict[str, int] = {}
    stack: list[str] = []

    def walk(items: list, weight: int) -> None:
        for unit, _, repeated, *texts in items:
            now = weight * (3 if repeated else 1)
            if isinstance(unit, list):
                walk(unit, now)
            elif unit == "#":
                if stack:
                    slots[stack[0]] = slots.get(stack[0], 0) + (now if "*" in texts[0] or not texts[0].layout() else 0)
            elif unit.startswith("/"):
                if stack and stack[-1].split(".")[0] == unit[1:]:
                    stack.pop()
            elif (name := unit.split(".")[0]) in ("article", "main"):
                slots[unit] = slots.get(unit, 0) + (1_000_000 if name == "article" else 500_000)
            elif name not in _OPEN_ENDED | {"html", "body"} and not unit.endswith("-aside"):
                stack.append(unit)

    walk(wrapper, 1)
    return max(slots, key=lambda unit: (slots[unit], unit)) if slots else None


def element_text(html: str, element: str | None, layout: frozenset[str] = frozenset()) -> str | None:
    """The text in all elements that look like ``element`` (None: in the body), without the parts that are no article.

    Texts of the layout are left out, unless they are most of the text: then the pages of the
    host are versions of one article.  None if the page has no such element.
    """
    name = element.split(".")[0] if element else None
    texts, fixed, depth, met, before = [], [], 0 if element else 1, not element, ""
    for kind, value in page_tokens(html):
        if kind == "text":
            if depth:
                if layout and text_mark(before, value) in layout:
                    fixed.append(len(texts))
                texts.append(value)
            continue
        texts.append(" ")
        before = value
        if name and kind != "aside" and value.split(".")[0] == name:
            if kind == "end":
                depth = max(0, depth - 1)
            elif depth or value == element:
                depth, met = depth + 1, True
    if fixed and 2 * sum(len(texts[i]) for i in fixed) < sum(len(t) for t in texts if t != " "):
        for i in fixed:
            texts[i] = " "
    return " ".join("".join(texts).split()) if met else None


def article_text(html: str | None, element: str | None, layout: frozenset[str] = frozenset()) -> str:
    """The article of one page; a page without the element of its host is read by a wrapper of its own."""
    if not html:
        return ""
    text = element_text(html, element, layout) if element else None
    return text if text is not None else element_text(html, article_element(page_expression(html)), layout) or ""


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper (as JSON), the article element and the layout texts of every host, from all of its pages.

    ``pages`` has host and html.  Each task aligns what it reads; different results of
    the same host are aligned in two steps, so a host with very many pages costs no more
    in the end than one with many layouts.
    """
    def aligned(parse):
        def run(batches):
            known: dict[str, list] = {}
            alike: dict[tuple[str, str], list] = {}

            def settle():
                for (host, _), now in alike.items():
                    known[host] = align(known[host], now) if host in known else now
                alike.clear()

            for batch in batches:
                for host, text in zip(batch[0].to_pylist(), batch[1]):
                    now = parse(text.as_py())
                    key = (host, shape(now))
                    alike[key] = unite([alike[key], now], texts_of_all) if key in alike else now
                    if len(alike) >= OPEN_LAYOUTS:
                        settle()
            settle()
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(known), pa.string()), pa.array([json.dumps(w) for w in known.values()], pa.string()),
                 pa.array([article_element(w) for w in known.values()], pa.string()),
                 pa.array([layout_texts(w) for w in known.values()], pa.list_(pa.string()))], ["host", "wrapper", "element", "layout"])
        return run

    fields = "host string, wrapper string, element string, layout array<string>"
    found = pages.where("html is not null").select("host", "html").mapInArrow(aligned(page_expression), fields)
    for keys in (["host", "part"], ["host"]):
        different = found.select("host", "wrapper").distinct().withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(64)))
        different = different.repartition(*keys).sortWithinPartitions("host", "wrapper").select("host", "wrapper")
        found = different.mapInArrow(aligned(lambda text: json.loads(text, object_hook=Texts)), fields)
    return found


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add ``text``: the article of each page as one line, blocks joined by a space.

    Pages need url and html; other columns stay, but for one named text.  Menus,
    headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are
    left out, and so is text that the pages of a host have in common.  Null html gives an
    empty text; pages without a host count as one host, copies of a page as one page.
    """
    kept = pages.drop("text")
    hosts = stored(infer_wrappers(pages.select(url_host(F.col("url")).alias("host"), "html")).select("host", "element", "layout"), "wrappers")
    size = hosts.agg(F.sum(1 + F.size("layout"))).first()[0] or 0
    row = kept.select(F.struct(*kept.columns).alias("row"), url_host(F.col("url")).alias("host"), "html")
    found = row.join(F.broadcast(hosts) if size <= BROADCAST_HOSTS else hosts, "host", "left")

    @F.pandas_udf("string")
    def article(html: pd.Series, element: pd.Series, layout: pd.Series) -> pd.Series:
        return pd.Series([article_text(h, e, frozenset(() if t is None else t)) for h, e, t in zip(html, element, layout)], dtype=object)

    return found.select("row.*", article("html", "element", "layout").alias("text"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_articles(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
