"""Mixing sources to target weights by capped water-filling, with built-in functions only.

The word budget is shared by weight. A source that would be repeated more than ``max_epochs`` times
is clamped there and its excess is shared again, until no source is above its cap. Each source is
then repeated whole as often as fits its target, and the rest is filled with its documents in a
seeded order, so the words taken differ from the target by at most half a document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.llm.support import build_lookup, store
from placeweave.operators.ordering import with_running_totals

# A word is a run of anything but ASCII white space.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


class SourceMix:
    """How often each document ``(doc_id, source, text)`` appears in a mix.

    ``weights`` maps sources to weights, unlisted ones weighing nothing, or is a sequence that is
    dealt again and again to the sources in code point order, null last. ``budget`` is the size of
    the mix as a multiple of the corpus's words; if the caps don't allow it, the mix is smaller.

    A null source is a source of its own. A null text has no words, and a source without words is
    left out. Rows with equal id and text share one draw and so are repeated equally often. The
    result depends on ``seed``, but not on the order or partitioning of the rows. Texts of any
    length are counted whole, other columns may have any names, and an empty table gives no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: float = 2.0,
        seed: int = 0,
    ):
        values = list(weights.values() if isinstance(weights, Mapping) else weights)
        if not values or min(*values, budget, max_epochs) < 0:
            raise ValueError(
                "Weights must be given; they, budget and max_epochs can't be negative"
            )
        self._seed = seed
        size = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
        self._sizes = store(
            docs.select("doc_id", size.alias("size"), *self._lot()), words=F.sum("size")
        )
        sources = _assign_source_weights(self._sizes.frame, weights)
        words = budget * (self._sizes.metrics["words"] or 0)
        targets = water_fill(sources, words, max_epochs)
        self._plan = build_lookup(_compute_epochs(self._sizes.frame, targets), "group")

    def targets(self) -> DataFrame:
        """Each ``source`` with its ``weight``, ``source_size`` and ``target``, in words."""
        return self._plan.frame.select(
            "group.source", "weight", "source_size", "target"
        )

    def report(self) -> DataFrame:
        """One row per document, with its ``copies`` in the mix and the words ``taken`` from it."""
        rows = self._plan.join(self._sizes).withColumn("copies", _copy_count())
        taken = (F.col("copies") * F.col("size")).alias("taken")
        return rows.select(
            "doc_id", "size", "source_size", "target", taken, "copies", "group.source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mix itself: each row of ``docs``, with all its columns, once for every copy."""
        rows = docs.select(F.struct("*").alias("row"), *self._lot())
        copy = F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
        return self._plan.join(rows).select("row", copy).select("row.*")

    def _lot(self) -> list[Column]:
        # Inside a struct, a null source joins like any other.
        draw = F.xxhash64(F.lit(self._seed), "doc_id", "text")
        return alias_columns(group=F.struct("source"), draw=draw)


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add the ``target`` of each row ``(source_size, weight)``. Only totals leave the executors."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, n_clamped = 0.0, None
    while True:
        clamped = cap <= weight * level
        count, used, free_weight = sources.agg(
            F.count_if(clamped),
            F.sum(F.when(clamped, cap)),
            F.sum(F.when(~clamped, weight)),
        ).first()
        if count == n_clamped or not free_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (budget - (used or 0)) / free_weight)
        n_clamped = count


def _assign_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = store(
        sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    ).frame
    ranked = with_running_totals(
        sources, [_source_sort_order()], rank=F.lit(1), end=F.col("source_size")
    )
    if isinstance(weights, Mapping):
        entries = [
            F.struct(
                F.struct(F.lit(source).cast("string").alias("source")),
                F.lit(float(weight)),
            )
            for source, weight in weights.items()
        ]
        weight = F.zeroifnull(
            F.try_element_at(F.map_from_entries(F.array(*entries)), "group")
        )
    else:
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("rank") - 1) % len(weights)
        ]
    return store(ranked.withColumn("weight", weight)).frame


def _compute_epochs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``whole`` epochs and the ``last_draw`` that is taken once more."""
    whole = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    sources = build_lookup(targets.withColumn("whole", whole), "group")
    draws = sizes.groupBy("group", "draw").agg(F.sum("size").alias("size"))
    queue = with_running_totals(
        draws, [_source_sort_order(), "draw"], words=F.col("size")
    )
    midpoint = F.expr("words - (end - source_size) - size / 2")
    taken = sources.join(queue).filter(
        midpoint < F.expr("target - whole * source_size")
    )
    last_draws = taken.groupBy("group").agg(F.max("draw").alias("last_draw"))
    return sources.frame.join(last_draws, "group", "left")


def _source_sort_order() -> Column:
    return F.col("group.source").asc_nulls_last()


def _copy_count() -> Column:
    return F.expr("whole + if(draw <= last_draw, 1, 0)")
