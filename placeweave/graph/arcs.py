"""Shared utilities for iterative graph algorithms: pre-partitioned arcs and checkpointed loops.

Each step joins a state table to the arcs (directed edges) and aggregates by vertex. Arcs are not
reshuffled after the first step, hubs are salted across tasks, and messages to the same vertex are
combined map-side before the shuffle. Checkpoints truncate the lineage.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.operators.joins import HotKeys
from placeweave.workspace import (
    MaterializedTable,
    checkpoint,
    choose_partition_count,
    settings,
)

Step = Callable[[DataFrame], DataFrame]

# Steps run in one job between checkpoints. Losing an executor recomputes at most this many steps.
STEPS_PER_CHECKPOINT = 4


class Arcs:
    """Cached arcs ``(node, dst, ...)``, partitioned by source vertex. See :func:`laid_out`."""

    def __init__(self, table: MaterializedTable, hubs: HotKeys, num_partitions: int):
        self.metrics = table.metrics
        self._hubs = hubs
        self._keys = ["node", *hubs.columns]
        self.frame = hubs.scatter().repartition(num_partitions, *self._keys).persist()

    def send(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state`` to the outgoing arcs of its ``node``."""
        return self.frame.join(
            self._hubs.replicate(state).hint("shuffle_hash"), self._keys
        )

    def gather(
        self, state: DataFrame, messages: DataFrame, group_col: str, *agg_exprs: Column
    ) -> DataFrame:
        """Left-join ``state`` to ``messages`` aggregated by ``node`` and ``group_col``.

        A row with no messages appears once, with nulls. Only messages to hubs are split across
        multiple tasks.
        """
        salted = self._hubs.deal(messages, F.hash(group_col)).repartition(*self._keys)
        aggregated = salted.groupBy(*self._keys, group_col).agg(*agg_exprs)
        return self._hubs.replicate(state).join(
            aggregated.hint("merge"), self._keys, "left"
        )

    def origins(self) -> DataFrame:
        """Return the distinct ``node`` values that have an outgoing arc."""
        return self.frame.select("node").distinct()

    def origin(self, name: str) -> DataFrame:
        """Return one row for the given ``node`` if it has an outgoing arc, otherwise no rows."""
        return self.origins().filter(F.col("node") == name)


@contextmanager
def laid_out(arcs: DataFrame, fan_out: int = 1, **metrics: Column) -> Iterator[Arcs]:
    """Partition and cache arcs ``(src, dst, ...)`` for ``fan_out`` state rows per vertex.

    Within the context, the shuffle partition count is fixed based on the graph size and adaptive
    query execution is disabled. This keeps the state co-partitioned with the arcs between steps,
    including across checkpoints.
    """
    spark = arcs.sparkSession
    arc_table = checkpoint(arcs.withColumnRenamed("src", "node"), **metrics)
    hubs = HotKeys(arc_table, ["node"], fan_out=max(fan_out, 1))
    num_partitions = choose_partition_count(spark, arc_table.rows * fan_out)
    conf_overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": num_partitions,
    }
    with settings(spark, conf_overrides):
        cached_arcs = Arcs(arc_table, hubs, num_partitions)
        try:
            yield cached_arcs
        finally:
            cached_arcs.frame.unpersist()


def lazy_checkpoint(state: DataFrame) -> DataFrame:
    """Truncate a step's plan without executing it, so the next step can use the result twice."""
    return state.checkpoint(eager=False)


def iterate_until_converged(
    state: DataFrame, step: Step, active_condition: str, max_steps: int | None = None
) -> DataFrame:
    """Apply ``step`` until no row matches ``active_condition`` or ``max_steps`` is reached.

    Convergence is only checked at checkpoints, so ``step`` must be safe to run on converged state.
    """
    state = lazy_checkpoint(state)
    for num_steps in _checkpoint_intervals(max_steps):
        for step_index in range(num_steps):
            state = step(lazy_checkpoint(state) if step_index else state)
        checkpointed = checkpoint(state, active=F.count_if(F.expr(active_condition)))
        state = checkpointed.frame
        if not checkpointed.metrics["active"]:
            break
    return state


def iterate_with_history(
    state: DataFrame, step: Step, active_condition: str, max_steps: int | None = None
) -> list[MaterializedTable]:
    """Like :func:`iterate_until_converged`, but return the initial and per-step active rows.

    The result has one table per checkpoint. Its ``nearest`` and ``furthest`` metrics are the
    minimum and maximum of the ``hops`` column in that table.
    """
    history_hops = F.when(~F.col("_carried"), F.col("hops"))
    active_count = F.count_if(F.col("_carried") & F.expr(active_condition))
    history = []
    state = lazy_checkpoint(state)
    frontiers = [state.filter(active_condition)]
    for num_steps in _checkpoint_intervals(max_steps):
        for _ in range(num_steps):
            state = lazy_checkpoint(step(state))
            frontiers.append(state.filter(active_condition))
        levels = reduce(DataFrame.union, frontiers).withColumn("_carried", F.lit(False))
        checkpointed = checkpoint(
            levels.union(state.withColumn("_carried", F.lit(True))),
            active=active_count,
            nearest=F.min(history_hops),
            furthest=F.max(history_hops),
        )
        history.append(
            MaterializedTable(
                checkpointed.frame.filter("NOT _carried").drop("_carried"),
                checkpointed.metrics,
            )
        )
        state = checkpointed.frame.filter("_carried").drop("_carried")
        frontiers = []
        if not checkpointed.metrics["active"]:
            break
    return history


def union_bands(history: list[MaterializedTable]) -> DataFrame:
    """Union the per-checkpoint tables returned by :func:`iterate_with_history`."""
    return reduce(DataFrame.union, (table.frame for table in history))


def _checkpoint_intervals(max_steps: int | None) -> Iterator[int]:
    """Yield the number of steps before each checkpoint. Zero steps still yields one interval."""
    remaining = math.inf if max_steps is None else max_steps
    while remaining > STEPS_PER_CHECKPOINT:
        yield STEPS_PER_CHECKPOINT
        remaining -= STEPS_PER_CHECKPOINT
    yield remaining
