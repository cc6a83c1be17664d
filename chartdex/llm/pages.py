"""Main text of web pages: markup roles, and lines that neighbouring pages of a host share.

Pages of a host are ordered by URL path and compared with their neighbours.
The longest common subsequence of two pages' text lines is their template, and
its lines are deleted, unless markup shows whose they are: text in an article or
main element is the page's own, so a paragraph that two articles quote stays,
and text in menus, footers, forms, adverts and comments goes even where no
neighbour repeats it. A part of an article with a doubtful name, such as
"share-of-the-market", loses the lines that a neighbour shares.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartdex.functions.ranking import join_back, ordered_position
from chartdex.llm.corpus import checkpointed, staged
from chartdex.session import ship_package

#: Pages compared with each other in one group; the last group of a host may be almost twice as large.
GROUP_PAGES = 32

#: A tag with its attributes, where only a value after "=" may be quoted. Nothing is read twice, so time grows with length.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>""")
#: Once a tag has no end in the page, later ones end at the next angle bracket.
_OPEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>?")
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+""")
_RAW = {"script", "style", "template", "noscript", "svg", "iframe", "textarea", "title", "select", "button"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
              "strong sub sup td th time tt u var wbr".split())
_MAIN, _ASIDE = {"article", "main"}, {"nav", "footer", "aside", "form", "dialog", "menu"}
#: Words in class, id and role names that mark parts outside the article.
_ASIDE_NAMES = set("advert advertisement breadcrumb breadcrumbs comment comments cookie cookies footer masthead modal nav navbar "
                   "navigation newsletter pagination popup sidebar sponsored toolbar".split())
#: Words that do so only in a name without any word of the subject, as in "share-buttons" but not in "social-history".
_DOUBTFUL_NAMES = set("ad ads banner consent header menu notice promo related respond share social sponsor subscribe widget".split())
_LAYOUT_NAMES = set("area bar block bottom box button buttons container content group icons inner item items left links list "
                    "main outer right section site top wrap wrapper".split())

#: Inside an article, in an article's part with a doubtful name, and outside any known part.
OWN, DOUBTFUL, UNSURE = 3, 2, 1
#: Cells of a comparison table held at once; longer lists are halved first.
TABLE_CELLS = 1_000_000


@dataclass
class Line:
    text: str
    zone: int


def _zone(tag: str, attributes: str, around: int) -> int:
    """The zone inside an element, given the one around it; 0 for parts outside the article."""
    if not around or tag in _ASIDE or tag == "header" and around == UNSURE:
        return 0
    names, main = [], tag in _MAIN
    for m in _ATTRIBUTE.finditer(attributes):
        if m[2] and m[1].lower() in ("class", "id", "role"):
            value = html.unescape(m[2].strip("\"'")).lower()
            main |= m[1].lower() == "role" and value.strip() == "main"
            names += [{w for w in re.split(r"[^a-z]+", name) if w} for name in value.split()]
    if any(n & _ASIDE_NAMES or n & _DOUBTFUL_NAMES and n <= _DOUBTFUL_NAMES | _LAYOUT_NAMES for n in names):
        return 0
    if main:
        return OWN
    return DOUBTFUL if around == OWN and any(n & _DOUBTFUL_NAMES for n in names) else around


def page_lines(page: str) -> list[Line]:
    """Text lines of a page by block element, without the parts that markup names as something else."""
    lines: list[Line] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = [("", UNSURE)]
    opened: Counter[str] = Counter()

    def close_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and stack[-1][1]:
            lines.append(Line(text, stack[-1][1]))

    at, pattern = 0, _TAG
    while (start := page.find("<", at)) >= 0:
        parts.append(page[at:start])
        if page.startswith(("<!", "<?"), start):
            mark = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(mark, start)
            at = end + len(mark) if end >= 0 else len(page)
            continue
        found = pattern.match(page, start)
        if not found and re.match(r"</?[a-zA-Z]", page[start:start + 3]):
            pattern = _OPEN_TAG
            found = pattern.match(page, start)
        if not found:
            parts.append("&lt;")
            at = start + 1
            continue
        at = found.end()
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in _INLINE:
            if tag in ("br", "td", "th"):
                parts.append(" ")
            continue
        close_line()
        if tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*+>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif closing and opened[tag]:
            while stack[-1][0] != tag:
                opened[stack.pop()[0]] -= 1
            opened[stack.pop()[0]] -= 1
        elif not closing and tag not in _VOID and tag not in ("p", "li"):
            stack.append((tag, _zone(tag, attributes, stack[-1][1])))
            opened[tag] += 1
    parts.append(page[at:])
    close_line()
    return lines


def _lengths(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """After each element of ``a``: the longest common subsequence so far with every beginning of ``b``."""
    row = np.zeros(len(b) + 1, np.int32)
    yield row
    for x in a:
        after = np.zeros_like(row)
        after[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x)))
        row = after
        yield row


def _common(a: np.ndarray, b: np.ndarray, i: int, j: int) -> Iterator[tuple[int, int]]:
    """Places of a longest common subsequence, counted from ``i`` and ``j``; memory grows with the lengths, not their product."""
    if not len(a) or not len(b):
        return
    if len(a) > 1 and len(a) * len(b) > TABLE_CELLS:
        half = len(a) // 2
        left = deque(_lengths(a[:half], b), maxlen=1)[0]
        right = deque(_lengths(a[half:][::-1], b[::-1]), maxlen=1)[0]
        cut = int(np.argmax(left + right[::-1]))
        yield from _common(a[:half], b[:cut], i, j)
        yield from _common(a[half:], b[cut:], i + half, j + cut)
        return
    best = list(_lengths(a, b))
    x, y = len(a), len(b)
    while x and y:
        if a[x - 1] == b[y - 1]:
            x, y = x - 1, y - 1
            yield i + x, j + y
        elif best[x - 1][y] >= best[x][y - 1]:
            x -= 1
        else:
            y -= 1


def shared_lines(first: list, second: list) -> tuple[set[int], set[int]]:
    """Positions of one longest common subsequence in both lists."""
    codes = {x: k for k, x in enumerate(set(first) & set(second))}
    a, b = [i for i, x in enumerate(first) if x in codes], [j for j, x in enumerate(second) if x in codes]
    left, right = np.array([codes[first[i]] for i in a], np.int64), np.array([codes[second[j]] for j in b], np.int64)
    n = min(len(a), len(b))
    same = left[:n] == right[:n]
    head = n if same.all() else int(np.argmin(same))
    same = left[head:][::-1][:n - head] == right[head:][::-1][:n - head]
    tail = n - head if same.all() else int(np.argmin(same))
    out = [(k, k) for k in range(head)] + [(len(a) - k, len(b) - k) for k in range(1, tail + 1)]
    out += _common(left[head:len(a) - tail], right[head:len(b) - tail], head, head)
    return {a[i] for i, _ in out}, {b[j] for _, j in out}


def template_lines(pages: list[list[int]]) -> list[set[int]]:
    """Positions of the lines that each page shares with its neighbours; pages of one host in URL order, lines as hashes."""
    drop: list[set[int]] = [set() for _ in pages]
    for k in range(len(pages) - 1):
        for at, positions in zip((k, k + 1), shared_lines(pages[k], pages[k + 1]), strict=True):
            drop[at] |= positions
    return drop


def _with_lines(rows: DataFrame) -> DataFrame:
    """Replace the last column, a page, by ``lines``: each its zone digit and its text, with line feeds between them."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = ["\n".join(f"{x.zone}{x.text}" for x in page_lines(p or "")) for p in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(marked, pa.string())], ["page_id", "url", "page_hash", "lines"])

    parsed = rows.mapInArrow(parse, "page_id long, url string, page_hash long, lines string")
    return parsed.withColumn("lines", F.filter(F.split("lines", "\n"), lambda x: x != ""))


def _groups(keys: DataFrame) -> DataFrame:
    """The host, place and group of every (page_id, url). A page's place among its host's pages decides its group.

    The first page of a group is also the last of the group before, so that all neighbours meet.
    """
    parts = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    address = F.coalesce("url", F.lit(""))
    keys = keys.distinct().select("page_id", "url", F.lower(F.regexp_extract(address, parts, 1)).alias("host"),
                                  F.regexp_extract(address, parts, 2).alias("path"))
    placed = ordered_position(keys, ["host"], [F.col("path"), F.col("url"), F.col("page_id")], "place")
    sizes = keys.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    last = F.greatest(F.floor(F.col("n") / GROUP_PAGES) - 1, F.lit(0))
    part = F.least(F.floor((F.col("place") - 1) / GROUP_PAGES), last)
    opens = (part > 0) & (F.col("place") - 1 == part * GROUP_PAGES)
    parts_of = F.when(opens, F.array(part - 1, part)).otherwise(F.array(part))
    return checkpointed(placed.join(sizes, "host").select("page_id", "url", "host", "place", F.explode(parts_of).alias("part")))


def _compared(table: pa.Table) -> pa.Table:
    table = table.sort_by([("place", "ascending"), ("page_hash", "ascending")])
    drop = template_lines(table["signs"].to_pylist())
    found = [(i, k) for i, (shared, unsure) in enumerate(zip(drop, table["unsure"].to_pylist(), strict=True))
             for k in unsure if k in shared]
    return table.select(["page_id", "url", "page_hash"]).take(pa.array([i for i, _ in found], pa.int64())).append_column(
        "line", pa.array([k for _, k in found], pa.int32()))


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null pages have the empty text. A page without a host is compared with
    others without one. Pages are compared by the hashes of their lines, in
    groups of neighbours, so neither a large host nor any text gathers in one
    task. Two copies of a page that are neighbours share every line: outside an
    article, all their text is then template.
    """
    ship_package(pages.sparkSession)
    names = ["page_id", "url", "page_hash"]
    rows = _with_lines(pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.xxhash64(page).alias("page_hash"), page))
    zone = {name: F.lit(str(name)) for name in (OWN, DOUBTFUL, UNSURE)}
    # Beside an article, text outside it is not the page's own, whoever shares it.
    least = F.when(F.exists("lines", lambda x: x >= zone[DOUBTFUL]), zone[DOUBTFUL]).otherwise(zone[UNSURE])
    unsure = F.filter(F.transform("lines", lambda x, i: F.when((x >= least) & (x < zone[OWN]), i)), lambda i: i.isNotNull())
    signs = rows.select(*names, unsure.alias("unsure"), F.transform("lines", lambda x: F.xxhash64(F.substr(x, F.lit(2)))).alias("signs"))
    groups = _groups(pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url")))
    grouped = join_back(signs, groups, names[:2], "inner").groupBy("host", "part")
    found = grouped.applyInArrow(_compared, "page_id long, url string, page_hash long, line int")
    template = staged(found.groupBy(*names).agg(F.collect_set("line").alias("template")), "template-lines")

    shared = F.coalesce("template", F.array().cast("array<int>"))
    own = F.filter("lines", lambda x, i: (x >= least) & ~F.array_contains(shared, i))
    text = F.array_join(F.transform(own, lambda x: F.substr(x, F.lit(2))), "\n\n")
    return join_back(rows, template, names).select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
