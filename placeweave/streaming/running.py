"""Helpers for starting streaming jobs and reading their output.

Each job stores its Spark checkpoint and output tables in one ``job_dir``, and resumes from that
checkpoint when restarted with the same folder. Commits are versioned by batch ID, so replaying a
batch after a failure is idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from placeweave.jobs import QUARANTINE
from placeweave.sources.folders import safe_overwrite_writer
from placeweave.workspace import settings

# State never expires, so store it on disk and upload only each batch's changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningJob:
    """A streaming query and a function to ``read`` its result as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()


def start(writer: DataStreamWriter, job_dir: str, every: str | None) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. "1 minute"), or ``availableNow`` if unset.

    State is stored in RocksDB unless the session or an existing checkpoint sets another provider.
    """
    spark = writer._spark
    trigger = {"processingTime": every} if every else {"availableNow": True}
    state_conf = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    with settings(spark, state_conf):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{job_dir}/checkpoint"
        )


def quarantine(rejected_df: DataFrame, job_dir: str, batch_id: int) -> None:
    """Write a batch's rejected rows to the job's ``quarantine`` table."""
    path = f"{job_dir}/{QUARANTINE}/batch={batch_id}"
    safe_overwrite_writer(rejected_df, path).parquet(path)


def read_quarantine(spark: SparkSession, job_dir: str, before_batch: int) -> DataFrame:
    """Read the rows quarantined by batches earlier than ``before_batch``."""
    folder = f"{job_dir}/{QUARANTINE}"
    schema = spark.read.parquet(f"{folder}/batch=0").schema.add("batch", "long")
    return spark.read.schema(schema).parquet(folder).filter(f"batch < {before_batch}")
