"""Schemas and readers for the Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from placeweave.sources.folders import file_stream_reader

GAZETTEER_FIELDS = (
    "city string, lat double, lng double, country string, iso2 string, admin string, "
    "capital string, population bigint, population_proper bigint"
)

SCHEMAS = {
    "wet_records": "record_no bigint, file_name string, arrived_at timestamp, content string",
    "wet_files": "file_path string, delivered_at timestamp, payload binary",
    "cities": f"line_no bigint, {GAZETTEER_FIELDS}",
    "places": f"line_no bigint, {GAZETTEER_FIELDS}",
    "gazetteer_lines": "line_no bigint, line_bytes binary",
    "edge_rows": "line_no bigint, export_date date, src string, dst string, weight bigint",
    "adjacency_lines": "line_no bigint, line_text string",
    "boundary_files": "file_name string, geojson string",
    "search_requests": (
        "request_id bigint, requested_at timestamp, start_city string, target_city string"
    ),
    "mention_labels": (
        "label_id bigint, record_no bigint, city string, is_place boolean, fold string"
    ),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the schema of table ``name``."""
    return (
        file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(folder)
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet ``(start_city, target_city)`` rows as lowercase ``start`` and ``target``."""
    requests = spark.read.schema("start_city string, target_city string").parquet(path)
    return requests.selectExpr(
        "lower(start_city) AS start", "lower(target_city) AS target"
    )
