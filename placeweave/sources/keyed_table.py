"""Merge-on-read upserts on plain Parquet, using versioned folders of changes."""

import re
from collections.abc import Iterator, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeweave.operators.joins import Lookup
from placeweave.sources.buckets import BucketedLookup, write_buckets
from placeweave.sources.folders import (
    list_child_names,
    is_write_complete,
    recursive_reader,
    safe_overwrite_writer,
)

_LABEL_PATTERN = re.compile(r"[\w.-]*", re.ASCII)


class KeyedTable:
    """A single-writer, merge-on-read table with atomic commits.

    A commit writes only its own rows, to ``changes/<version>+<label>``, and becomes visible once
    Spark marks that folder complete. A failed write therefore leaves the previous version readable,
    a repeated version is ignored, and write cost scales with the change rather than the table.
    Every ``compact_every`` commits, the table is compacted into ``snapshots`` to bound read cost.

    Reads return the latest value per key, except in columns that ``merge_exprs`` maps to an
    aggregate such as sum or min. Keys whose merged row fails ``row_filter`` are treated as deleted.

    With ``bucket_by``, each commit is bucketed by that key, and reads filtered by a
    :class:`BucketedLookup` scan only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_exprs: Mapping[str, Column] | None = None,
        row_filter: str = "true",
        compact_every: int = 16,
        bucket_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._combine = merge_exprs or {}
        self._keep = row_filter
        self._compact_every = compact_every
        self._bucket_by = bucket_by

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        latest_version, _ = next(self._finished("changes"), (-1, None))
        return latest_version + 1

    def has_label(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(self._finished("changes", f"*+{label}"))

    def commit(
        self, rows: DataFrame, version: int | None = None, label: str = ""
    ) -> None:
        """Upsert ``rows`` (one per key) as the given or next version, unless already committed."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-'; got {label!r}"
            )
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version:
            return
        self._write(rows, f"changes/{version:012d}+{label}")
        if len(self._live_parts()) >= self._compact_every:
            self._write(self.read(), f"snapshots/{version:012d}")

    def changes(self, version: int) -> DataFrame:
        """Return the rows committed in ``version``."""
        ((_, folder),) = self._finished("changes", f"{version:012d}+*")
        return self._read(folder)

    def read(self, only: Lookup | None = None) -> DataFrame:
        """Read the table as of the latest commit, with one row per key.

        If ``only`` is given, rows are filtered to its keys before any shuffle.
        """
        version_dfs = self._steps(only)
        df = reduce(DataFrame.union, version_dfs)
        if only is not None:
            df = only.join(df, how="left_semi", skewed=False)
        if len(version_dfs) > 1:
            df = self._combined(df)
        return df.select(self._schema.names).filter(self._keep)

    def scan(self, lookup: BucketedLookup) -> DataFrame:
        """Return the unmerged rows in the buckets of ``lookup``, including those of other keys."""
        return reduce(DataFrame.union, self._steps(lookup)).drop("_version")

    def _steps(self, only: Lookup | None) -> list[DataFrame]:
        """Return a DataFrame, tagged with ``_version``, per active version that may hold the keys.

        Falls back to a single empty DataFrame if there are none.
        """
        version_dfs = []
        for version, folder in self._live_parts():
            can_prune = self._bucket_by and isinstance(only, BucketedLookup)
            if folders := only.folders(self._spark, folder) if can_prune else [folder]:
                version_dfs.append(
                    self._read(*folders).withColumn("_version", F.lit(version))
                )
        if version_dfs:
            return version_dfs
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        )
        return [
            self._spark.range(1).select(*null_cols, F.lit(0).alias("_version")).limit(0)
        ]

    def _combined(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            self._combine.get(name, F.max_by(name, "_version")).alias(name)
            for name in self._schema.names
            if name not in self._keys
        ]
        return (
            rows.groupBy(self._keys).agg(*agg_exprs)
            if agg_exprs
            else rows[self._keys].distinct()
        )

    def _live_parts(self) -> list[tuple[int, str]]:
        """Return the version and path of the latest snapshot, if any, and of all later commits."""
        snapshot = next(self._finished("snapshots"), None)
        if snapshot is None:
            return list(self._finished("changes"))
        return [
            snapshot,
            *takewhile(lambda part: part[0] > snapshot[0], self._finished("changes")),
        ]

    def _finished(
        self, subfolder: str, pattern: str = "[0-9]*"
    ) -> Iterator[tuple[int, str]]:
        """Yield the version and path of each complete folder matching ``pattern``, newest first."""
        parent = f"{self._path}/{subfolder}"
        for name in reversed(list_child_names(self._spark, parent)):
            if fnmatchcase(name, pattern) and is_write_complete(
                self._spark, f"{parent}/{name}"
            ):
                yield int(name.partition("+")[0]), f"{parent}/{name}"

    def _read(self, *folders: str) -> DataFrame:
        return recursive_reader(self._spark).schema(self._schema).parquet(*folders)

    def _write(self, rows: DataFrame, folder: str) -> None:
        typed_df = rows.select(
            [F.col(field.name).cast(field.dataType) for field in self._schema]
        )
        path = f"{self._path}/{folder}"
        if self._bucket_by:
            write_buckets(typed_df, self._bucket_by, path)
        else:
            safe_overwrite_writer(typed_df, path).parquet(path)
