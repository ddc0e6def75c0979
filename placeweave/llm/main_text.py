"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged into one tree. Parts repeated across many pages are treated as
template, and parts that vary as content. Entropy measures this variation for each node's
*presentation* (its sequence of children) and *content* (its text blocks). The two scores are combined
bottom-up, and low-importance subtrees are pruned from each page.

The tree is a table with one row per node, built by aggregation, so no task loads an entire host.
It includes every subtree. Entropy can't detect boilerplate that varies between pages, or any
boilerplate on a single-page host, so subtrees are also penalized for links and for menu, advert or
comment markup. These penalties are overridden where the tree shows that a subtree holds the page's
main content.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeweave.functions.columns import alias_columns
from placeweave.llm.page_outline import Outline, hash_int64
from placeweave.llm.page_tree import PageTree
from placeweave.llm.support import (
    decode_texts,
    build_lookup,
    split_batches,
    store,
    encode_utf8,
)
from placeweave.llm.url_lists import extract_url_host

_OUTLINE_SCHEMA = """
    nodes array<struct<path: long, parent: int, role: int, kind: long, chars: int, link_chars: int,
                       in_article: boolean, next: int>>,
    features array<struct<path: long, is_style: boolean, feature: long, chars: int>>,
    block_nodes array<int>, blocks array<string>"""


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Return the main ``text`` and its length ``n_chars`` for each ``(page_id, url, html)`` row.

    Text is taken from the page's most informative subtree, excluding parts whose importance is
    below ``threshold`` times that of the subtree. Character references are decoded, whitespace
    within a block is collapsed, and blocks are joined by line feeds; ``<br>`` also ends a block.

    Null HTML is treated as empty, and malformed markup is parsed on a best-effort basis. A page
    without a host is treated as its own site. Duplicate rows are preserved in the output, but pages
    with the same content count once in the tree, so a duplicated article isn't mistaken for a
    template. Other columns are ignored, and empty input produces an empty result. Each page,
    however long, is parsed in full by one task, which holds its outline as Python objects.
    """
    site = F.coalesce(
        F.nullif(extract_url_host("url"), F.lit("")), F.sha1(encode_utf8("html"))
    )
    outline_schema = StructType.fromDDL(_OUTLINE_SCHEMA)
    outlines = pages.select(
        "page_id",
        "url",
        *alias_columns(site=encode_utf8(site), html=encode_utf8("html"))
    ).mapInArrow(
        partial(_parse_outlines, layout=to_arrow_schema(outline_schema)),
        StructType([*pages.select("page_id", "url").schema, *outline_schema]),
    )
    outlines = store(outlines.withColumn("page", F.monotonically_increasing_id())).frame
    nodes = outlines.select("page", F.posexplode("nodes").alias("index", "node"))
    scored_nodes = build_lookup(style_tree(outlines), "path").join(
        nodes.select("page", "index", "node.*")
    )
    fields = [
        name for name in scored_nodes.columns if name not in ("page", "path", "index")
    ]
    trees = scored_nodes.groupBy("page").agg(
        F.sort_array(F.collect_list(F.struct("index", *fields)))
    )
    keep_masks = trees.mapInArrow(
        partial(_prune_page_trees, threshold=threshold),
        "page long, kept array<boolean>",
    )
    content_blocks = F.expr(
        "filter(blocks, (block, number) -> kept[block_nodes[number]])"
    )
    return (
        build_lookup(keep_masks, "page")
        .join(outlines.drop("nodes", "features"), skewed=False)
        .select("page_id", "url", F.array_join(content_blocks, "\n").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def style_tree(outlines: DataFrame) -> DataFrame:
    """Build the style trees for all sites, with importance scores from 0 to 1 for each ``path``.

    For a node on m pages, ``presentation`` is the base-m entropy of the styles those pages use, and
    ``content`` is one minus the mean base-m entropy of each block's distribution over those pages.
    """
    features = outlines.select("features").distinct().select(F.inline("features"))
    feature_counts = features.groupBy("path", "is_style", "feature", "chars").count()
    path_stats = feature_counts.groupBy("path").agg(
        F.expr("sum(count) FILTER (WHERE is_style) AS pages"),
        F.expr("count_if(is_style) AS styles"),
        F.expr("sum(count * ln(count)) FILTER (WHERE is_style) AS style_spread"),
        F.expr("try_divide(sum(chars * ln(count)), sum(chars)) AS block_spread"),
        F.expr("sum(chars * count) AS chars"),
    )
    return path_stats.selectExpr(
        "path",
        "pages",
        "styles",
        "round(1 - zeroifnull(try_divide(style_spread, pages * ln(pages))), 9) AS presentation",
        "round(1 - zeroifnull(try_divide(block_spread, ln(pages))), 9) AS content",
        "chars / pages AS usual_chars",
    )


def _parse_outlines(
    batches: Iterable[pa.RecordBatch], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        outlines = map(
            Outline, decode_texts(batch["html"]), decode_texts(batch["site"])
        )
        outline_batch = pa.RecordBatch.from_pylist(
            [_outline_to_row(outline) for outline in outlines], layout
        )
        columns = [batch["page_id"], batch["url"], *outline_batch.columns]
        yield pa.record_batch(columns, ["page_id", "url", *layout.names])


def _outline_to_row(outline: Outline) -> dict:
    """Convert an outline to a row. A node's ``next`` is the node owning the block after its last block."""
    nodes = outline.nodes
    block_nodes = [index for index, _ in outline.blocks]
    next_nodes = dict(pairwise(block_nodes))
    features = {
        (node.path, True, hash_int64(" ".join(node.style)), 0) for node in nodes
    }
    features.update(
        (nodes[index].path, False, hash_int64(text), len(text))
        for index, text in outline.blocks
    )
    return {
        "nodes": [
            (
                n.path,
                n.parent,
                n.role,
                n.kind,
                n.chars,
                n.link_chars,
                n.in_article,
                next_nodes.get(index),
            )
            for index, n in enumerate(nodes)
        ],
        "features": sorted(features),
        "block_nodes": block_nodes,
        "blocks": [text for _, text in outline.blocks],
    }


def _prune_page_trees(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        keep_masks = [PageTree(nodes).kept(threshold) for nodes in batch[1].to_pylist()]
        yield pa.record_batch({"page": batch["page"], "kept": keep_masks})
