"""SparkSession builders tuned for these jobs. Any other session works too."""

import os

from pyspark.sql import SparkSession

_COMMON_CONF = {
    # Let Spark clean up checkpoints from iterative jobs once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    "spark.checkpoint.compress": True,
    # The JVM lower-cases names just as well and avoids the seconds spent loading ICU tables.
    "spark.sql.icu.caseMappings.enabled": False,
    # Capturing the Python call site of every column slows down planning in each iteration.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def cluster_session() -> SparkSession.Builder:
    """Return a builder that leaves the cluster and ``spark.checkpoint.dir`` to ``spark-submit``."""
    return SparkSession.builder.appName("placeweave").config(map=_COMMON_CONF)


def local_session(cores: int | None = None) -> SparkSession.Builder:
    """Return a local-mode builder that partitions even small inputs across the available cores."""
    cores = cores or os.cpu_count()
    local_conf = {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.files.openCostInBytes": 256 << 10,
        "spark.ui.enabled": False,
    }
    return cluster_session().master(f"local[{cores}]").config(map=local_conf)
