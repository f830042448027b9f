"""Main text of web pages by wrapper induction.

Pages of one host come from one or more layouts. The outlines of their DOM trees
are aligned by simple tree matching, which finds the largest common part with the
order of siblings kept, and merged into one wrapper for each layout. Then every
page is laid over its wrapper, and for each place in it Spark counts how many
different pages hold the same text there. Texts that a good share of these pages
repeat are template; what varies is content. So are places that hold
little but links on most pages. Elements that by their tag or role hold menus,
forms and the like are no content either. A class or id that names such a
container (adverts, notices, reader comments) counts only if the page has other
text to speak of.

Neighbouring siblings of the same kind (paragraphs, list entries) share one place
in the wrapper, but the text of each is counted by itself."""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm.tables import stored

#: A text is template only if this many different pages have it in one place,
LEAST_PAGES = 8
#: and this share of the pages that have the place.
TEMPLATE_SHARE = 0.5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_ATTRIBUTES = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_DIGITS = re.compile(r"\d+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Opening one of these ends an open element of the same group, unless a container stands between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("html body div section article main aside nav header footer table ul ol dl td th form blockquote".split())
#: Elements that never hold article text.
OTHER_TAGS = frozenset("head nav footer aside form button select menu dialog object".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Words that name such a container in a class or id, alone or joined to each other or to one of the neutral words.
OTHER_CLASSES = frozenset("ad ads adv advert advertisement sponsored sponsor promo banner sidebar menu nav navbar navigation "
                          "breadcrumb breadcrumbs footer comment comments disqus respond cookie cookies consent notice notices "
                          "newsletter subscribe signup popup modal share sharing social related recommended widget".split())
NEUTRAL_WORDS = frozenset("area bar block box container content inner items left list main outer page primary right row section "
                          "site slot text top bottom unit wrap wrapper".split())
#: Such a container keeps its text if the rest of the page has less than one in so many characters of it.
LEAST_REST = 20
#: A place holds links if so much of its text is in links, on ``TEMPLATE_SHARE`` of the pages.
LINK_SHARE = 0.9
LINKS = -1
#: Elements nested deeper are read as if they stood side by side.
DEEPEST = 200


class Node:
    """An element. ``parts`` holds its text and elements in page order."""

    __slots__ = ("tag", "kind", "other", "named", "parts")

    def __init__(self, tag: str, kind: str, other: bool, named: bool = False):
        self.tag, self.kind, self.other, self.named, self.parts = tag, kind, other, named, []


class Text(NamedTuple):
    """A node's text: its checksum (0 if it has none), characters, and those in links."""

    sum: int
    chars: int
    linked: int


def _names_other(names: str) -> bool:
    """Whether a class or id consists of words for such a container."""
    for name in names.split():
        words = set(filter(None, re.split(r"[^a-z]+", name)))
        if words & OTHER_CLASSES and words <= OTHER_CLASSES | NEUTRAL_WORDS:
            return True
    return False


def _element(tag: str, attributes: str, within: list[Node]) -> Node:
    found = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTES.findall(attributes)} if attributes else {}
    names = f"{found.get('class', '')} {found.get('id', '')}"
    other = (tag in OTHER_TAGS or tag == "header" and not any(n.tag in ("article", "main") for n in within)
             or found.get("role") in OTHER_ROLES or "hidden" in found or found.get("aria-hidden") == "true")
    named = tag not in ("html", "body", "article", "main") and _names_other(names)
    return Node(tag, f"{tag}.{_DIGITS.sub('', found.get('class', ''))}", other, named)


def parse(page: str) -> Node:
    """The page's tree. Unclosed elements end where HTML ends them; scripts,
    styles, comments and the title are left out."""
    root = Node("", "", False)
    open_nodes, at = [root], 0

    def put(part: str) -> None:
        if len(open_nodes) > DEEPEST:
            node = open_nodes[-1]
            own = Node(node.tag, node.kind, node.other, node.named)
            own.parts.append(part)
            open_nodes[DEEPEST - 1].parts.append(own)
        else:
            open_nodes[-1].parts.append(part)

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            put(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            for k in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[k].tag == tag:
                    del open_nodes[k:]
                    break
                if tag in INLINE and open_nodes[k].tag not in INLINE:
                    break
            continue
        if tag == "br":
            put("\n")
        if tag in VOID:
            continue
        ended = CLOSES.get(tag, set()) if tag in INLINE or tag in CLOSES else {"p"}
        for k in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[k].tag in ended:
                del open_nodes[k:]
                break
            if open_nodes[k].tag in CONTAINERS:
                break
        node = _element(tag, m[4], open_nodes)
        if len(open_nodes) >= DEEPEST:
            node.other |= open_nodes[-1].other
            node.named |= open_nodes[-1].named
        else:
            open_nodes[-1].parts.append(node)
        open_nodes.append(node)
    if at < len(page):
        put(page[at:])
    return root


def outline(nodes: list[Node], places: list[list[Node]]) -> list:
    """The wrapper form ``[kind, pages, parts]`` of neighbouring nodes of one
    kind. Appends the nodes of each place to ``places``, parents first."""
    places.append(nodes)
    inner = [p for n in nodes for p in n.parts if isinstance(p, Node) and not p.other and p.tag not in INLINE]
    return [nodes[0].kind, 1, [outline(group, places) for group in _groups(inner)]]


def read_texts(node: Node, texts: dict[int, Text], in_link: bool = False) -> Text:
    """A node's text; ``texts`` gets those of all nodes in it."""
    sum_ = chars = linked = 0
    in_link |= node.tag == "a"
    for part in node.parts:
        if isinstance(part, str):
            if text := _SPACE.sub(" ", part).strip():
                sum_ = zlib.crc32(text.encode("utf-8", "replace"), sum_)
                chars += len(text)
                linked += len(text) * in_link
        elif not part.other and (inner := read_texts(part, texts, in_link)).sum:
            sum_ = zlib.crc32(inner.sum.to_bytes(4, "little"), sum_)
            chars, linked = chars + inner.chars, linked + inner.linked
    texts[id(node)] = Text(sum_, chars, linked)
    return texts[id(node)]


def holds_links(text: Text) -> bool:
    return text.chars > 0 and text.linked >= LINK_SHARE * text.chars


def _groups(nodes: list[Node]) -> list[list[Node]]:
    groups: list[list[Node]] = []
    for node in nodes:
        if groups and groups[-1][0].kind == node.kind:
            groups[-1].append(node)
        else:
            groups.append([node])
    return groups


def match(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the number of nodes in the largest common part of
    two outlines of the same kind, and which of their parts it pairs."""
    rows, columns = a[2], b[2]
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    same = {}
    for i, x in enumerate(rows, 1):
        for j, y in enumerate(columns, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1])
            if x[0] == y[0]:
                same[i, j] = match(x, y)[0]
                best[i][j] = max(best[i][j], best[i - 1][j - 1] + same[i, j])
    pairs, i, j = [], len(rows), len(columns)
    while i and j:
        if (i, j) in same and best[i][j] == best[i - 1][j - 1] + same[i, j]:
            pairs.append((i - 1, j - 1))
            i, j = i - 1, j - 1
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return 1 + best[-1][-1], pairs[::-1]


def _size(tree: list) -> int:
    return 1 + sum(map(_size, tree[2]))


def _united(a: list, b: list) -> list:
    """All nodes of two outlines, common ones once, with the pages that have them."""
    parts, i, j = [], 0, 0
    for x, y in [*match(a, b)[1], (len(a[2]), len(b[2]))]:
        parts += a[2][i:x] + b[2][j:y]
        if x < len(a[2]):
            parts.append(_united(a[2][x], b[2][y]))
        i, j = x + 1, y + 1
    return [a[0], a[1] + b[1], parts]


def nearest(tree: list, wrappers: list[list]) -> int | None:
    """The wrapper most like an outline. One that shares less than half of the
    smaller tree is another layout."""
    best, size = (0.0, None), _size(tree)
    for k, wrapper in enumerate(wrappers):
        common, other = match(tree, wrapper)[0], _size(wrapper)
        if common * 2 >= min(size, other) and common / (size + other) > best[0]:
            best = common / (size + other), k
    return best[1]


def add_outline(wrappers: list[list], tree: list) -> None:
    """Merge an outline into the wrapper of its layout, or start a new one."""
    k = nearest(tree, wrappers)
    if k is None:
        wrappers.append(tree)
    else:
        wrappers[k] = _united(wrappers[k], tree)


def _frequent(tree: list) -> list:
    """Without nodes that too few pages have for any template text."""
    return [tree[0], tree[1], [_frequent(p) for p in tree[2] if p[1] >= LEAST_PAGES]]


@lru_cache(4096)
def _aligned(shape: str, wrappers: str) -> list[str | None]:
    """For each place of an outline, parents first, its name in the host's wrappers."""
    tree, known = json.loads(shape), json.loads(wrappers)
    names: list[str | None] = []

    def walk(own: list, wrapper: list | None, name: str | None) -> None:
        names.append(name)
        pairs = dict(match(own, wrapper)[1]) if wrapper else {}
        for i, part in enumerate(own[2]):
            j = pairs.get(i)
            walk(part, None if j is None else wrapper[2][j], None if j is None else f"{name}.{j}")

    k = nearest(tree, known)
    walk(tree, None if k is None else known[k], None if k is None else str(k))
    return names


def placed(root: Node, wrappers: str) -> list[tuple[str, list[Node]]]:
    """The page's nodes by their place in the host's wrappers; none if no layout fits."""
    places: list[list[Node]] = []
    shape = json.dumps(outline([root], places))
    return [(name, nodes) for name, nodes in zip(_aligned(shape, wrappers), places) if name is not None]


def _blocks(node: Node, template: set[int]) -> Iterator[str]:
    """Text blocks in page order; block elements separate them."""
    held: list[str] = []

    def walk(n: Node) -> Iterator[str]:
        for part in n.parts:
            if isinstance(part, str):
                held.append(part)
            elif part.other or id(part) in template:
                if part.tag not in INLINE:
                    yield from flush()
            elif part.tag in INLINE:
                yield from walk(part)
            else:
                yield from flush()
                yield from walk(part)
                yield from flush()

    def flush() -> Iterator[str]:
        if held:
            if text := _SPACE.sub(" ", html.unescape("".join(held))).strip():
                yield text
            held.clear()

    yield from walk(node)
    yield from flush()


def _main(root: Node, texts: dict[int, Text]) -> Node:
    """The page's only article or main element if it has over a third of the text, else the whole page."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.tag in ("article", "main") and not node.other:
            found.append(node)
        elif not node.other:
            todo.extend(p for p in node.parts if isinstance(p, Node))
    return found[0] if len(found) == 1 and texts[id(found[0])].chars * 3 > texts[id(root)].chars else root


def _named(root: Node, texts: dict[int, Text], template: set[int]) -> set[int]:
    """Containers that their class or id tells from content, if the rest of the page has enough text."""
    found, lost, todo = set(), 0, [root]
    while todo:
        node = todo.pop()
        if node.named or id(node) in template:
            lost += texts[id(node)].chars
            found |= {id(node)} if node.named else set()
        else:
            todo.extend(p for p in node.parts if isinstance(p, Node) and not p.other)
    within = sum(texts[i].chars for i in found if i not in template)
    return found if (texts[id(root)].chars - lost) * LEAST_REST >= within else set()


def extract(page: str | None, wrappers: str | None = None, template: frozenset = frozenset()) -> str:
    """The page's main text: blocks in page order, joined by an empty line.
    ``template`` has (place, checksum) of the host's template texts, (place,
    ``LINKS``) for places of links, and (layout, None) for each layout with enough
    pages to tell what varies. Other pages are judged by their own text."""
    root, texts = parse(page or ""), {}
    read_texts(root, texts)
    places = placed(root, wrappers) if wrappers and template else []
    dropped = {id(n) for name, nodes in places for n in nodes
               if (name, texts[id(n)].sum) in template or (name, LINKS) in template and holds_links(texts[id(n)])}
    dropped |= _named(root, texts, dropped)
    known = places and (places[0][0], None) in template
    return "\n\n".join(_blocks(root if known else _main(root, texts), dropped))


@lru_cache(256)
def _loaded(template: str) -> frozenset:
    return frozenset((place, text and int(text)) for place, text in json.loads(template))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrappers`` (JSON, one for each layout) from all rows of
    ``pages`` (``host``, ``html``). Equal outlines are counted first and then
    merged in two steps, so a host with most of all pages burdens no single task."""

    @F.pandas_udf("string")
    def shape(found: pd.Series) -> pd.Series:
        return pd.Series([json.dumps(outline([parse(p)], [])) for p in found], dtype=object)

    def counted(tree: list, n: int) -> list:
        return [tree[0], tree[1] * n, [counted(p, n) for p in tree[2]]]

    def merge(last: bool):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            wrappers: list[list] = []
            for trees, n in sorted(zip(rows["wrappers"], rows["n"]), key=lambda r: (-r[1], r[0])):
                for tree in json.loads(trees):
                    add_outline(wrappers, counted(tree, n))
            if last:
                wrappers = [_frequent(w) for w in wrappers if w[1] >= LEAST_PAGES]
            return pd.DataFrame({"host": [key[0]], "wrappers": [json.dumps(wrappers)], "n": [1]})

        return run

    shapes = pages.where("host IS NOT NULL AND length(html) > 0").select("host", shape("html").alias("shape"))
    shapes = shapes.groupBy("host", "shape").agg(F.count("*").alias("n"))
    parts = shapes.select("host", F.concat(F.lit("["), "shape", F.lit("]")).alias("wrappers"), "n", (F.crc32("shape") % 32).alias("part"))
    kind = "host string, wrappers string, n long"
    parts = parts.groupBy("host", "part").applyInPandas(merge(False), kind)
    return parts.groupBy("host").applyInPandas(merge(True), kind).drop("n")


def template_texts(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: the places and checksums of texts that enough of
    its pages repeat, and each layout with enough different pages (without a
    checksum). ``pages`` has ``host``, ``html`` and ``wrappers``."""

    def texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, page, wrappers in zip(frame["host"], frame["html"], frame["wrappers"]):
                root, held = parse(page), {}
                whole = read_texts(root, held).sum
                for name, nodes in placed(root, wrappers):
                    own = [held[id(n)] for n in nodes]
                    rows += [(host, name, text or None, whole) for text in {0, *(t.sum for t in own), LINKS * any(map(holds_links, own))}]
            yield pd.DataFrame(rows, columns=["host", "place", "text", "page"]).astype({"text": "Int64"})

    found = pages.where("length(html) > 0 AND length(wrappers) > 2").select("host", "html", "wrappers").mapInPandas(
        texts, "host string, place string, text long, page long")
    counts = found.distinct().groupBy("host", "place", "text").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    counts = stored(counts, "page-texts")
    places = counts.where("text IS NULL").select("host", "place", F.col("n").alias("pages"))
    template = counts.where("text IS NOT NULL").join(places, ["host", "place"]).where(F.col("n") >= F.col("pages") * TEMPLATE_SHARE)
    layouts = places.where("NOT contains(place, '.')").withColumn("text", F.lit(None).cast("long"))
    both = template.select("host", "place", "text").unionByName(layouts.select("host", "place", "text"))
    return both.groupBy("host").agg(F.to_json(F.collect_list(F.array(F.col("place"), F.col("text").cast("string")))).alias("template"))


def with_main_text(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Append ``main_text`` to each row. A page without html has an empty one;
    one without a host is read without a wrapper."""
    pages = pages.drop("main_text").withColumn("_host", F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)))
    sources = pages.select(F.col("_host").alias("host"), F.col(source).alias("html"))
    wrappers = stored(host_wrappers(sources), "wrappers")
    template = template_texts(sources.join(wrappers, "host"))
    known = stored(wrappers.join(template, "host"), "templates").withColumnRenamed("host", "_host")
    joined = pages.join(known, "_host", "left")

    @F.pandas_udf("string")
    def text(found: pd.Series, wrappers: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([extract(p, w, _loaded(t)) if w and t else extract(p) for p, w, t in zip(found, wrappers, template)],
                         dtype=object)

    return joined.withColumn("main_text", text(source, "wrappers", "template")).drop("_host", "wrappers", "template")
