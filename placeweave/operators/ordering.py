"""Running totals and rankings that never sort a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.workspace import checkpoint


def with_running_totals(
    rows: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive running total of each integer column in ``amounts``; ``order`` must be unique.

    Rows are range-partitioned. Each partition computes its own running total, offset by the totals
    of the preceding partitions, so only one row per partition is collected to the driver.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned).frame
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    partition_totals = partitioned.groupBy("_range").agg(*sums).collect()
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def get_partition_offset(name: str) -> Column:
        totals = {row["_range"]: row[name] for row in partition_totals}
        preceding_totals = (
            totals.get(index) or 0 for index in range(max(totals, default=0))
        )
        offsets = ", ".join(
            f"{offset}L" for offset in accumulate(preceding_totals, initial=0)
        )
        return F.expr(f"array({offsets})[_range]")

    return partitioned.withColumns(
        {
            name: get_partition_offset(name) + F.sum(amount).over(window)
            for name, amount in amounts.items()
        }
    ).drop("_range")


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number in the given ``order``, which must be unique."""
    return with_running_totals(rows, order, **{name: F.lit(1)})


def top_per_group(
    rows: DataFrame, group: str, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so a large group sends only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)
