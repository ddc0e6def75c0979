"""Summary statistics for box plots and histograms.

Rows are first aggregated to a count per distinct value, so even a heavily skewed value takes one
row. Exact quartiles are then computed from a distributed running total of those counts.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.operators.ordering import with_running_totals

WHISKER_IQR_MULTIPLIER = 1.5
MAX_BINS = 50


class FiveNumberSummary(NamedTuple):
    """A measure's minimum, maximum and linearly interpolated quartiles."""

    least: float
    q1: float
    median: float
    q3: float
    greatest: float


class _Distribution(NamedTuple):
    counts: DataFrame
    n: int
    summaries: list[FiveNumberSummary]


def compute_box_plot_stats(
    scored_edges: DataFrame, measures: Sequence[str] = ("strength",)
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each measure (Tukey, 1977)."""
    counts, _, summaries = _describe(scored_edges, measures)

    def lookup_by_measure(values: Sequence) -> Column:
        return F.lit(list(values))[F.col("measure_no")]

    _, q1, median, q3, _ = map(lookup_by_measure, zip(*summaries))
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    value = F.col("value")
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    box_stats = counts.groupBy("measure_no").agg(
        F.sum("count").alias("n"),
        F.min(F.when(is_inlier, value)).alias("whisker_lo"),
        F.max(F.when(is_inlier, value)).alias("whisker_hi"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias("n_outliers"),
    )
    return box_stats.select(
        lookup_by_measure(measures).alias("measure"),
        "n",
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        "whisker_lo",
        "whisker_hi",
        "n_outliers",
    )


def strength_histogram(scored_edges: DataFrame, bins: int | None = None) -> DataFrame:
    """Count edges in equal-width ``[lo, hi)`` bins of ``strength``, including empty bins.

    The last bin includes its upper bound.
    """
    counts, n, (summary,) = _describe(scored_edges, ["strength"])
    bins = bins or _choose_bin_count(summary, n)
    width = (summary.greatest - summary.least) / bins
    boundaries = F.lit(
        [summary.least + width * index for index in range(bins)] + [summary.greatest]
    )
    assigned_bin = F.size(
        F.filter(F.slice(boundaries, 1, bins), lambda lo: lo <= F.col("value"))
    )
    all_bins = scored_edges.sparkSession.range(bins if n else 0, numPartitions=1)
    bin_counts = (
        counts.select(assigned_bin.alias("bin"), "count")
        .union(all_bins.selectExpr("int(id + 1)", "0"))
        .groupBy("bin")
        .agg(F.sum("count").alias("n_edges"))
    )
    bin_no = F.col("bin")
    return bin_counts.select(
        "bin",
        boundaries[bin_no - 1].alias("lo"),
        boundaries[bin_no].alias("hi"),
        "n_edges",
    )


def approx_quantiles(
    df: DataFrame, column: str, permilles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return quantiles as ``(permille, estimate, n)``, with rank error at most ``n / accuracy``."""
    estimates = F.percentile_approx(
        column, [permille / 1000 for permille in permilles], accuracy
    )
    summary = df.agg(estimates.alias("estimates"), F.count(column).alias("n"))
    return summary.select(
        F.posexplode("estimates").alias("nth", "estimate"), "n"
    ).select(F.lit(list(permilles))[F.col("nth")].alias("permille"), "estimate", "n")


def _choose_bin_count(summary: FiveNumberSummary, n: int) -> int:
    """Apply the Freedman-Diaconis rule (1981), or the square-root rule if the IQR is zero."""
    value_range = summary.greatest - summary.least
    iqr = summary.q3 - summary.q1
    if value_range == 0:
        return 1
    n_bins = math.ceil(value_range / (2 * iqr / n ** (1 / 3))) if iqr else math.isqrt(n)
    return min(n_bins, MAX_BINS)


def _describe(df: DataFrame, measures: Sequence[str]) -> _Distribution:
    values = F.array(*(F.col(name).cast("double") for name in measures))
    counts = with_running_totals(
        df.dropna(subset=list(measures))
        .select(F.posexplode(values).alias("measure_no", "value"))
        .groupBy("measure_no", "value")
        .count(),
        ["measure_no", "value"],
        through=F.col("count"),
    )
    n = (counts.agg(F.sum("count")).first()[0] or 0) // len(measures)
    if n == 0:
        return _Distribution(counts, 0, [FiveNumberSummary(*[0.0] * 5)] * len(measures))

    # The running total spans all measures, and each occupies n consecutive ranks.
    quartile_positions = [divmod(quartile * (n - 1), 4) for quartile in range(5)]
    required_ranks = {
        offset + min(lower_rank + step, n - 1)
        for offset in range(0, n * len(measures), n)
        for lower_rank, _ in quartile_positions
        for step in (0, 1)
    }
    matching_ranks = F.filter(
        F.lit(sorted(required_ranks)),
        lambda rank: rank.between(
            F.col("through") - F.col("count"), F.col("through") - 1
        ),
    )
    value_by_rank = dict(counts.select(F.explode(matching_ranks), "value").collect())

    def interpolate_quartile(rank: int, remainder: int) -> float:
        lower = value_by_rank[rank]
        return (
            lower + (value_by_rank[rank + 1] - lower) * remainder / 4
            if remainder
            else lower
        )

    summaries = [
        FiveNumberSummary(
            *(
                interpolate_quartile(index * n + lower_rank, remainder)
                for lower_rank, remainder in quartile_positions
            )
        )
        for index in range(len(measures))
    ]
    return _Distribution(counts, n, summaries)
