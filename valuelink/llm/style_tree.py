"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, in which each element is identified by its label path from the root.
Parts that repeat across a site are treated as template, and parts that vary as content. Each node gets two entropy
scores across its pages: *presentation* (its sequence of children) and *content* (its text blocks). Each page is then
matched against the tree and its low-importance branches are pruned; see ``pruning``.

Each page is parsed once into a persisted outline, and HTML is never shuffled. The merge aggregates over hashes, so a
large host is distributed across all tasks and row size does not grow with host size. Pages with the same set of nodes
share a *layout*. Outlines are joined to node statistics by layout, so that side of the join scales with the number of
templates rather than pages.
"""

import json
from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from valuelink.llm import dom
from valuelink.llm.batches import stored, sanitised_text, with_computed
from valuelink.llm.furniture import find_boilerplate_hints
from valuelink.llm.pruning import NodeStats, main_blocks
from valuelink.operators.lookup import Lookup
from valuelink.schemas import quoted
from valuelink.session import checkpoint

_BODY_NODE_KEY = 0
_OUTLINE_SCHEMA = "outline string, text_hash long, nodes array<long>, features array<long>, weights array<float>"


def build_style_trees(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return one row per ``host`` and tree ``node``, with ``pages``, ``presentation``, ``styles`` and ``content``.

    Both importance scores range from 0 (identical on every page) to 1 (different on each). Nodes found on only one
    page have importance 1 by definition and are omitted. Pages are deduplicated by text within each host, so a
    duplicated article is not mistaken for template. Pages without a host are ignored.
    """
    return _merge_outlines(_parse_pages(pages, url, html))


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Extract ``text`` from each page's full ``html``: the blocks left after pruning, in order, separated by blank lines.

    ``trees`` is the output of ``build_style_trees`` and is built from ``pages`` by default. Null HTML and pages without
    an article yield an empty string. A page whose URL is null or has no host is pruned using only its markup. If
    branches tie for the main text, the first is chosen. All rows are preserved, including duplicates, and empty input
    gives empty output. The HTML column is dropped, an existing ``text`` column is replaced, and all others are kept.
    """
    outlines = stored(_parse_pages(pages, url, html))
    join_keys = ["host", "layout"]
    distinct_nodes = F.array_sort(F.array_distinct("nodes"))
    keyed_outlines = outlines.withColumns(
        {"layout": F.xxhash64(distinct_nodes), "nodes": distinct_nodes}
    )
    # Layout hash collisions are harmless: they only add extra nodes that are never looked up.
    layouts = checkpoint(keyed_outlines.select(*join_keys, "nodes").dropna().distinct())
    layout_nodes = layouts.select(*join_keys, F.explode("nodes").alias("node"))
    node_stats = Lookup(_merge_outlines(outlines) if trees is None else trees).attach(
        layout_nodes, ["host", "node"], "inner"
    )
    layout_stats = node_stats.groupBy(*join_keys).agg(
        F.collect_list(F.struct("node", *NodeStats._fields)).alias("site")
    )

    def extract_batch(outline_batch: pa.Array, site_batch: pa.Array) -> list[list[str]]:
        return [
            list(
                map(
                    _extract_page_text,
                    outline_batch.to_pylist(),
                    site_batch.to_pylist(),
                )
            )
        ]

    joined = Lookup(layout_stats).attach(
        keyed_outlines.select(*join_keys, "row", "outline"), join_keys
    )
    extracted = with_computed(
        joined, extract_batch, "text string", F.col("outline"), F.col("site")
    )
    return extracted.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _parse_pages(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Return each page's non-HTML columns as a ``row`` struct, its ``host`` hash and the ``_build_outline`` columns."""
    row = F.struct("*").withField("text", F.lit(""))
    row = row if html == "text" else row.dropFields(quoted(html))
    rows = pages.select(
        row.alias("row"),
        _hash_host(url).alias("host"),
        sanitised_text(html).alias("html"),
    )

    def parse_batch(html_batch: pa.Array) -> list[tuple]:
        return list(zip(*map(_build_outline, html_batch.to_pylist()), strict=True))

    return with_computed(rows, parse_batch, _OUTLINE_SCHEMA, F.col("html")).drop("html")


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    grouped = outlines.filter(F.col("host").isNotNull()).groupBy("host", "text_hash")
    deduplicated = grouped.agg(
        F.min(F.struct("nodes", "features", "weights")).alias("page")
    ).select("host", "page.*")
    exploded = deduplicated.select(
        "host", F.inline(F.arrays_zip("nodes", "features", "weights"))
    )
    features = exploded.toDF("host", "node", "feature", "weight").groupBy(
        "host", "node", "feature"
    )
    features = features.agg(
        F.count("*").alias("pages"), F.sum("weight").alias("weight")
    )

    is_style = F.col("weight") == 0
    pages_with_node = F.sum(F.when(is_style, F.col("pages")))

    def compute_entropy(weight: Column) -> Column:
        redundancy = F.try_divide(
            F.sum(weight * F.log("pages")), F.sum(weight) * F.log(pages_with_node)
        )
        return F.round(1 - F.coalesce(redundancy, F.lit(0.0)), 4)

    node_stats = features.groupBy("host", "node").agg(
        pages_with_node.alias("pages"),
        compute_entropy(F.when(is_style, F.col("pages"))).alias("presentation"),
        F.count_if(is_style).alias("styles"),
        compute_entropy(F.col("weight")).alias("content"),
    )
    return node_stats.filter(F.col("pages") > 1)


def _hash_host(url: str) -> Column:
    hostname = F.regexp_extract(
        F.lower(sanitised_text(url)),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)",
        1,
    )
    return F.when(hostname != "", F.xxhash64(hostname))


def _hash(text: str, seed: int) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1


def _compute_node_keys(page: dom.Page) -> dict[dom.Element, int]:
    """Map each element to its node key.

    Sibling containers with the same label are distinguished by position. Sibling text blocks with the same label,
    such as paragraphs or list items, share a key.
    """
    keys = {page.elements[0]: _BODY_NODE_KEY}
    for element in page.elements:
        ordinals: dict[str, int] = {}
        for child in element.children:
            label = child.tag.label
            ordinals[label] = (
                1 if child.tag.name in dom.TEXT_BLOCKS else ordinals.get(label, 0) + 1
            )
            keys[child] = _hash(label, keys[element] + ordinals[label])
    return keys


def _build_outline(html: str) -> tuple:
    """Return a page's elements and blocks as JSON, a page-specific text hash, and its nodes, features and weights.

    A node's presentation feature has weight 0. Its text blocks are weighted by length and normalised to sum to 1, so
    every page contributes equally.
    """
    page = dom.parse(html)
    keys = _compute_node_keys(page)
    hints = find_boilerplate_hints(page)
    styles = {}
    char_counts = Counter()
    boilerplate = set()
    for element, node in keys.items():
        char_counts[node] += element.chars
        if node not in styles:
            styles[node] = " ".join(
                label
                for label, _ in groupby(child.tag.label for child in element.children)
            )
        if (
            hints.get(element) == dom.BoilerplateHint.VARYING
            or element.parent in boilerplate
        ):
            boilerplate.add(element)
    weights = {(node, _hash(style, 1)): 0.0 for node, style in styles.items()}
    content_features = []
    for element, text in page.blocks:
        node, feature = keys[element], _hash(text, 2)
        weights[node, feature] = (
            weights.get((node, feature), 0.0) + len(text) / char_counts[node]
        )
        if element not in boilerplate:
            content_features.append(feature)
    nodes, features = zip(*weights, strict=True)
    outline = json.dumps(
        dom.to_lists(page, hints), ensure_ascii=False, separators=(",", ":")
    )
    return (
        outline,
        _hash(str(content_features), 3),
        nodes,
        features,
        list(weights.values()),
    )


def _extract_page_text(outline: str, site: list[dict] | None) -> str:
    page = dom.from_lists(*json.loads(outline))
    node_stats = {record.pop("node"): NodeStats(**record) for record in site or ()}
    element_stats = {
        element: node_stats[key]
        for element, key in _compute_node_keys(page).items()
        if key in node_stats
    }
    return "\n\n".join(main_blocks(page, element_stats))
