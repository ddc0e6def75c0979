"""A positional inverted index of pages, and proximity search for token pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.operators.joins import HotKeys, Lookup
from placeweave.operators.mentions import tokenize
from placeweave.workspace import checkpoint


def build_postings(pages: DataFrame) -> DataFrame:
    """Replace ``content`` with one row per distinct ``token`` and its ascending ``positions``."""
    tokens = tokenize(pages)
    positions = F.sort_array(F.collect_list("position")).alias("positions")
    return tokens.groupBy(tokens.drop("position").columns).agg(positions)


def find_closest_pages(
    postings: DataFrame, pairs: DataFrame, page_keys: Sequence[str]
) -> DataFrame:
    """Return ``n_pages``, the minimum ``gap`` and its page for each co-occurring pair.

    ``pairs`` holds distinct ``(src, dst)`` rows, and ``postings`` the :func:`build_postings` output
    for their names. ``page_keys`` identify a page; their order breaks ties. Each pair probes only
    the pages of its rarer name, so a frequent name is expensive only when paired with another.
    """
    postings = checkpoint(postings)
    doc_frequencies = Lookup(postings.frame.groupBy("token").count(), "token")
    is_src_rarer = "src_count <= dst_count"
    probe_exprs = (
        f"if({is_src_rarer}, src, dst) AS token",
        f"if({is_src_rarer}, dst, src) AS partner",
    )
    probes = doc_frequencies.join_ends(pairs).selectExpr(*probe_exprs)
    probes = checkpoint(probes, names=F.approx_count_distinct("token"))
    pairs_per_token = probes.rows // (probes.metrics["names"] or 1) + 1
    candidates = HotKeys(postings, ["token"], fan_out=pairs_per_token).join(
        [probes.frame], "inner"
    )
    partner_postings = postings.frame.withColumnsRenamed(
        {"token": "partner", "positions": "others"}
    )
    nearest = F.min(
        F.struct(min_position_gap("positions", "others").alias("gap"), *page_keys)
    )
    return (
        candidates.join(partner_postings, ["partner", *page_keys])
        .groupBy(
            *alias_columns(
                src=F.least("token", "partner"), dst=F.greatest("token", "partner")
            )
        )
        .agg(*alias_columns(n_pages=F.count("*"), nearest=nearest))
        .select("src", "dst", "n_pages", "nearest.*")
    )


def min_position_gap(left: str, right: str) -> Column:
    """Compute the minimum distance between elements of two position arrays by merging them."""

    def tag_positions(positions: str, side: int) -> Column:
        return F.transform(
            positions, lambda position: position.cast("bigint") * 2 + side
        )

    def update_min_gap(acc: Column, current: Column) -> Column:
        previous = acc["last"]
        gap = F.when(
            current % 2 != previous % 2,
            F.shiftright(current, 1) - F.shiftright(previous, 1),
        )
        return F.struct(*alias_columns(last=current, gap=F.least(acc["gap"], gap)))

    merged = F.sort_array(F.concat(tag_positions(left, 0), tag_positions(right, 1)))
    initial_state = F.expr("named_struct('last', bigint(NULL), 'gap', bigint(NULL))")
    return F.aggregate(merged, initial_state, update_min_gap)["gap"].cast("int")
