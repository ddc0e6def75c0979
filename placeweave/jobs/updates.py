"""Persistent gazetteers and graphs that are updated incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions import warc
from placeweave.jobs import QUARANTINE
from placeweave.operators.cooccurrence import build_cooccurrence_edges
from placeweave.operators.dictionary import Dictionary
from placeweave.operators.gazetteer import build_gazetteer_lookup
from placeweave.operators.joins import Lookup
from placeweave.operators.mentions import extract_page_entities
from placeweave.operators.pages import DEFAULT_NEEDLE, filter_domain, with_domain
from placeweave.sources.gazetteers import parse_gazetteer
from placeweave.sources.graph_files import EDGE_FIELDS
from placeweave.sources.keyed_table import KeyedTable
from placeweave.sources.tables import GAZETTEER_FIELDS
from placeweave.workspace import checkpoint, write_table

_EDGE_KEYS = ("src", "dst")


class StoredGazetteer:
    """A gazetteer with one row per lower-cased name."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._table = KeyedTable(spark, f"{path}/places", GAZETTEER_FIELDS, ["city"])

    def read(self) -> DataFrame:
        return self._table.read()

    def seed(self, gazetteer: DataFrame) -> None:
        """Initialize the table with the last row for each name. No-op if the table already exists."""
        self._table.commit(_deduplicate_by_name(gazetteer), version=0)

    def upsert(self, lines: DataFrame) -> DataFrame:
        """Upsert raw CSV rows ``(line_no, line)``, writing malformed rows to ``quarantine``.

        Returns the updated table with a ``change`` column: "inserted", "replaced" or "kept".
        """
        valid, rejected = parse_gazetteer(lines)
        version = self._table.next_version()
        existing_keys = self.read().select("city", F.lit(True).alias("known"))
        write_table(rejected, f"{self._path}/{QUARANTINE}/version={version}")
        self._table.commit(_deduplicate_by_name(valid), version)
        upserted_keys = self._table.changes(version).select(
            "city", F.lit(True).alias("applied")
        )
        change_type = "if(applied, if(known, 'replaced', 'inserted'), 'kept')"
        flagged = (
            self.read()
            .join(existing_keys, "city", "left")
            .join(upserted_keys, "city", "left")
        )
        return flagged.withColumn("change", F.expr(change_type)).drop(
            "known", "applied"
        )


class AccumulatedGraph:
    """An edge table to which each crawl's weights are added exactly once.

    ``old_weight`` is an edge's seeded weight, ``added_weight`` is the total from all merged crawls,
    and ``weight`` is their sum.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "src string, dst string, old_weight bigint, added_weight bigint"
        aggregations = {name: F.sum(name) for name in ("old_weight", "added_weight")}
        self._table = KeyedTable(spark, path, schema, _EDGE_KEYS, aggregations)

    def read(self) -> DataFrame:
        return self._table.read().withColumn(
            "weight", F.expr("old_weight + added_weight")
        )

    def seed(self, edges: DataFrame) -> None:
        """Initialize the table from edges with one row per pair. No-op if the table already exists."""
        initial_edges = edges.selectExpr(
            *_EDGE_KEYS, "weight AS old_weight", "0 AS added_weight"
        )
        self._table.commit(initial_edges, version=0)

    def merge(self, entity_sets: DataFrame) -> bool:
        """Idempotently merge the co-occurrence edges of a crawl's entity sets.

        A crawl is identified by its pages, not its file names. Returns whether it was new.
        """
        pages = checkpoint(entity_sets, digest=F.bit_xor(F.xxhash64("doc_key")))
        label = f"crawl.{pages.rows}.{pages.metrics['digest']}"
        if self._table.has_label(label):
            return False
        edges = build_cooccurrence_edges(pages.frame)
        deltas = edges.selectExpr(
            *_EDGE_KEYS, "0 AS old_weight", "weight AS added_weight"
        )
        self._table.commit(deltas, label=label)
        return True


class RecrawledGraph:
    """A graph built from the latest capture of each URL, regardless of load order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dictionary: Dictionary,
        needle: str = DEFAULT_NEEDLE,
    ):
        self._dictionary = dictionary
        self._needle = needle
        capture_schema = (
            "address string, fetched_at timestamp, record_no bigint, "
            "entities array<string>, replaced array<string>"
        )
        self._captures = KeyedTable(
            spark, f"{path}/captures", capture_schema, ["address"]
        )
        self._edges = KeyedTable(
            spark,
            f"{path}/edges",
            EDGE_FIELDS,
            _EDGE_KEYS,
            {"weight": F.sum("weight")},
            "weight > 0",
        )

    def captures(self) -> DataFrame:
        """Return the latest capture and its entities for each ``address``."""
        return self._captures.read().drop("replaced")

    def edges(self) -> DataFrame:
        """Return the edges that occur in at least one current capture."""
        return self._edges.read()

    def load(self, records: DataFrame) -> None:
        """Ingest a batch of records, ignoring captures that are not newer than the stored ones.

        Captures are committed first, each with the entities it replaces. Edge deltas are derived
        from those rows alone, so the next load completes one that was interrupted between commits.
        """
        self._captures.commit(self._newer_captures(records))
        for version in range(self._edges.next_version(), self._captures.next_version()):
            self._edges.commit(
                _compute_edge_deltas(self._captures.changes(version)), version
            )

    def _newer_captures(self, records: DataFrame) -> DataFrame:
        pages = filter_domain(with_domain(records), self._needle).withColumns(
            {
                "address": warc.extract_target_uri("content"),
                "fetched_at": warc.extract_fetch_time("content"),
            }
        )
        capture_keys = ["record_no", "address", "fetched_at"]
        # Nulls sort first in a struct, so a capture without a timestamp is treated as the oldest.
        recency = F.struct("fetched_at", "record_no")
        latest_captures = checkpoint(
            extract_page_entities(
                pages, self._dictionary, capture_keys, keep_empty=True
            )
            .groupBy("address")
            .agg(
                F.max(recency).alias("new"),
                F.max_by("entities", recency).alias("entities"),
            )
        ).frame
        stored_captures = self._captures.read(
            only=Lookup(latest_captures.select("address"), "address")
        ).select("address", recency.alias("old"), F.col("entities").alias("replaced"))
        return (
            latest_captures.join(stored_captures, "address", "left")
            .filter("old IS NULL OR new > old")
            .select("address", "new.*", "entities", "replaced")
        )


def _deduplicate_by_name(gazetteer: DataFrame) -> DataFrame:
    return build_gazetteer_lookup(
        gazetteer, columns=gazetteer.drop("line_no", "city").columns
    )


def _compute_edge_deltas(captures: DataFrame) -> DataFrame:
    signed_entities = captures.selectExpr(
        "stack(2, 1, entities, -1, replaced) AS (sign, entities)"
    )
    net_weight = F.sum(F.col("sign") * F.col("weight")).alias("weight")
    return (
        build_cooccurrence_edges(signed_entities, by=["sign"])
        .groupBy(*_EDGE_KEYS)
        .agg(net_weight)
        .filter("weight != 0")
    )
