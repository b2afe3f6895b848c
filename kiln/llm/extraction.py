"""Main text of web pages by wrapper induction.

Pages of a host are made from a few layouts.  The layout that most of them
share is the host's wrapper; simple tree matching aligns the element tree of
every other layout with it, so that each text of each page gets a slot of the
wrapper.  A text that fills its slot on most pages is template, what varies is
content.  Slots are counted over all pages in Spark aggregations: neither the
order of pages nor a few odd ones matter, and no task gathers a host.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.html_tree import Page, article_blocks, parse
from kiln.llm.url_filter import url_parts
from kiln.session import materialize, scratch_path

#: Different pages that must share a text before it counts as template.
LEAST_PAGES = 10
#: Share of the pages with a slot that must have the same text in it.
TEMPLATE_SHARE = 0.6

#: A layout: depth and label of each element in page order; neighbours with equal labels and parent are one.
Layout = list[tuple[int, str]]

_SLOTS = "host string, lang string, layout string, nodes array<int>, keys array<long>, body long"


def _hash(text: str) -> int:
    """Signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest(text) - 2**63


def page_layout(page: Page) -> tuple[Layout, list[int], list[int]]:
    """The layout of a page, the layout element of each block, and a key of each block's text in its place.

    Only elements on the way to a text count.
    """
    used = [False] * len(page.tags)
    for node, _ in page.blocks:
        while node >= 0 and not used[node]:
            used[node] = True
            node = page.parents[node]
    layout, places, paths = [(0, "html")], {0: 0}, {0: _hash("html")}
    last_child: dict[int, tuple[str, int]] = {}
    for node in range(1, len(page.tags)):
        if not used[node]:
            continue
        up = places[page.parents[node]]
        label = page.tags[node] + "." + "".join(c for c in page.names[node] if not c.isdigit())
        if last_child.get(up, ("", 0))[0] == label:
            places[node] = last_child[up][1]
        else:
            places[node] = len(layout)
            last_child[up] = (label, len(layout))
            layout.append((layout[up][0] + 1, label))
        paths[node] = _hash(f"{paths[page.parents[node]]} {label}")
    return layout, [places[node] for node, _ in page.blocks], [_hash(f"{paths[node]}\n{text}") for node, text in page.blocks]


def _children(layout: Layout) -> list[list[int]]:
    out: list[list[int]] = [[] for _ in layout]
    way: list[int] = []
    for node, (depth, _) in enumerate(layout):
        del way[depth:]
        if way:
            out[way[-1]].append(node)
        way.append(node)
    return out


def match(a: Layout, b: Layout) -> dict[int, int]:
    """Simple tree matching: the elements of ``a`` and those of ``b`` that they align with.

    The matching keeps order and parents, joins equal labels only, and joins as
    many elements as possible.  Only elements of equal depth can match, so sizes are
    computed from the deepest level up, and pairs are read off from the top down.
    """
    below_a, below_b = _children(a), _children(b)
    at_depth: dict[int, tuple[dict, dict]] = {}
    for side, layout in enumerate((a, b)):
        for node, (depth, label) in enumerate(layout):
            at_depth.setdefault(depth, ({}, {}))[side].setdefault(label, []).append(node)
    size: dict[tuple[int, int], int] = {}

    def table(x: int, y: int) -> np.ndarray:
        """Most elements joined below ``x`` and ``y``, by number of first children taken from each."""
        best = np.zeros((len(below_a[x]) + 1, len(below_b[y]) + 1), np.int64)
        for i, p in enumerate(below_a[x]):
            joined = np.array([size.get((p, q), 0) for q in below_b[y]], np.int64)
            best[i + 1, 1:] = np.maximum.accumulate(np.maximum(best[i, 1:], best[i, :-1] + joined))
        return best

    for depth in sorted(at_depth, reverse=True):
        left, right = at_depth[depth]
        for label in left.keys() & right.keys():
            for x in left[label]:
                for y in right[label]:
                    size[x, y] = 1 + int(table(x, y)[-1, -1])
    pairs, todo = {0: 0}, [(0, 0)]
    while todo:
        x, y = todo.pop()
        best, i, j = table(x, y), len(below_a[x]), len(below_b[y])
        while i and j:
            if best[i, j] == best[i - 1, j]:
                i -= 1
            elif best[i, j] == best[i, j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs[below_a[x][i]] = below_b[y][j]
                todo.append((below_a[x][i], below_b[y][j]))
    return pairs


def _page_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["host", "lang", "layout", "nodes", "keys", "body"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int64()]
    for batch in batches:
        rows = []
        for host, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            page = parse(text.as_py() or "")
            layout, nodes, keys = page_layout(page)
            # Copies of an article are one page: what they share is no template.
            body = _hash("\n".join(page.blocks[k][1] for k in article_blocks(page)))
            rows.append((host, page.lang, json.dumps(layout), nodes, keys, body))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrapper slot of each element of a layout; elements that the wrapper lacks have slots of their own."""
    for batch in batches:
        slots = []
        for layout, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            layout = json.loads(layout)
            pairs = match(layout, json.loads(wrapper))
            way: list[str] = []
            own = []
            for node, (depth, label) in enumerate(layout):
                way[depth:] = [label]
                own.append(pairs[node] if node in pairs else _hash(" ".join(way)) | -(2**62))
            slots.append(own)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(slots, pa.list_(pa.int64()))], ["host", "lang", "layout", "slots"])


def induce_templates(pages: DataFrame) -> DataFrame:
    """Template texts of each host: ``host`` and the ``template`` keys; hosts without any have no row.

    ``pages`` has ``host`` and ``html``.  Pages in different languages have
    wrappers of their own.
    """
    spark = pages.sparkSession
    found = materialize(pages.select("host", "html").mapInArrow(_page_slots, _SLOTS), scratch_path(spark, "page-slots"))
    site = ["host", "lang"]
    layouts = found.groupBy(*site, "layout").agg(F.count("*").alias("pages"))
    wrappers = layouts.groupBy(*site).agg(
        F.max_by("layout", F.struct("pages", "layout")).alias("wrapper"), F.sum("pages").alias("pages")
    )
    aligned = (
        layouts.drop("pages")
        .join(wrappers.where(F.col("pages") >= LEAST_PAGES).drop("pages"), site)
        .select(*site, "layout", "wrapper")
        .mapInArrow(_align, "host string, lang string, layout string, slots array<long>")
    )
    texts = found.join(aligned, [*site, "layout"]).select(
        *site, "body", F.explode(F.arrays_zip("nodes", "keys")).alias("text"), "slots"
    )
    texts = texts.select(*site, "body", F.get("slots", F.col("text.nodes")).alias("slot"), F.col("text.keys").alias("key"))
    texts = materialize(texts.distinct(), scratch_path(spark, "slot-texts"))
    filled = texts.select(*site, "slot", "body").distinct().groupBy(*site, "slot").agg(F.count("*").alias("pages"))
    shared = texts.groupBy(*site, "slot", "key").agg(F.count("*").alias("same")).where(F.col("same") >= LEAST_PAGES)
    template = shared.join(filled, [*site, "slot"]).where(F.col("same") >= TEMPLATE_SHARE * F.col("pages"))
    return materialize(
        template.groupBy("host").agg(F.collect_set("key").alias("template")), scratch_path(spark, "templates")
    )


def main_text(html: str, template: set[int]) -> str:
    """Text blocks of a page's article, one per line, without those of its host's template.

    If all of the article is template, the page is a copy of its host's other
    pages and is returned whole.
    """
    page = parse(html)
    blocks = article_blocks(page)
    if template:
        keys = page_layout(page)[2]
        blocks = [k for k in blocks if keys[k] not in template] or blocks
    return "\n".join(page.blocks[k][1] for k in blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (empty if there is none) and
    ``n_chars``.  Null html is empty; pages without a host share one template.
    Repeated rows are pages of their own but say no more about a template than
    one.  Other columns are not looked at, and an empty table gives no rows.
    """
    host = F.coalesce(url_parts(F.col("url"))[0], F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = induce_templates(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(page.as_py() or "", set(template.as_py() or ()))
                for page, template in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(texts, pa.string()),
                    pa.array([len(text) for text in texts], pa.int64()),
                ],
                names=["page_id", "url", "text", "n_chars"],
            )

    return (
        pages.join(templates, "host", "left")
        .select("page_id", "url", "html", "template")
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
    )
