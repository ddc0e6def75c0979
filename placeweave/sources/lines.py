"""Read text files with a sort key that preserves the original line order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def line_order() -> Column:
    """Return a sort key that orders a file scan by file path, then by position in the file."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text files as ``(line, line_order)`` rows, replacing invalid UTF-8 with U+FFFD.

    Lines are split on CR, LF or CRLF, unless ``line_sep`` specifies one of them.
    """
    return spark.read.text(path, lineSep=line_sep).select(
        F.make_valid_utf8("value").alias("line"), line_order().alias("line_order")
    )
