"""Read gazetteers: headerless CSV files with nine fields, starting with the city name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeweave.functions.columns import prevent_pushdown
from placeweave.functions.text import cast_if_matches, normalize_entity_name
from placeweave.operators.ordering import with_row_number
from placeweave.sources.lines import read_lines
from placeweave.sources.quoted_csv import CSV_DIALECT, read_csv
from placeweave.sources.tables import GAZETTEER_FIELDS

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^,"][^,]*+)?'
_NUMBER_FORMATS = {
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "bigint": r"[+-]?\d+",
}


def read_entity_names(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Return the distinct ``entity`` names to match, taken from before each line's first comma.

    Lines with only commas after the name are skipped, and CSV quoting is not interpreted.
    """
    lines = read_lines(spark, path, line_sep).filter(F.col("line").rlike(",[^,]"))
    name = normalize_entity_name(F.substring_index("line", ",", 1))
    return lines.select(name.alias("entity")).filter("entity != ''").distinct()


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read a trusted gazetteer as typed rows with ``line_order`` and a lower-cased ``city``."""
    return read_csv(spark, path, GAZETTEER_FIELDS).withColumn("city", F.lower("city"))


def read_numbered_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Return ``(line_no, file_path, line)`` rows, numbered from 1 across all files in name order."""
    lines = with_row_number(
        read_lines(spark, path, line_sep), ["line_order"], "line_no"
    )
    return lines.select("line_no", "line_order.file_path", "line")


def parse_gazetteer(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows ``(line_no, line)`` into typed gazetteer rows and rejects with a ``reason``.

    A line is valid if it has exactly nine fields and each numeric field is empty or a number.
    """
    field_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(GAZETTEER_FIELDS)
    }
    string_schema = ", ".join(f"{name} string" for name in field_types)
    # Check the field count first, because the CSV parser fails the job on thousands of fields.
    is_well_formed = F.col("line").rlike(
        rf"\A{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{{len(field_types) - 1}}}\z"
    )
    parsed = F.when(is_well_formed, F.from_csv("line", string_schema, CSV_DIALECT))
    raw = F.col("raw")

    typed_cols = {name: raw[name] for name in field_types} | {"city": F.lower(raw.city)}
    reason = F.when(raw.isNull(), "wrong_field_count")
    for name, data_type in field_types.items():
        if data_type in _NUMBER_FORMATS:
            typed_cols[name] = cast_if_matches(
                raw[name], _NUMBER_FORMATS[data_type], data_type
            )
            reason = reason.when(
                raw[name].isNotNull() & typed_cols[name].isNull(), f"bad_{name}"
            )

    validated = lines.withColumn("raw", prevent_pushdown(parsed)).withColumn(
        "reason", reason
    )
    valid_rows = validated.filter("reason IS NULL").select(
        "line_no", *(value.alias(name) for name, value in typed_cols.items())
    )
    return valid_rows, validated.filter("reason IS NOT NULL").drop("raw")
