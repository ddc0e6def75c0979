"""Read boundaries from GeoJSON files and write them as features.

A file that fits in one task and holds a single feature collection is parsed directly. Other files
are split into features first, so a collection can be any size: only its *frame*, the JSON left
after replacing each run of features with its index range, is ever parsed as a whole.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns, prevent_pushdown
from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import with_running_totals
from placeweave.sources import folders
from placeweave.sources.json_splits import read_json_children
from placeweave.workspace import checkpoint

# Each level keeps nested JSON as a string, so a schema mismatch affects only that value.
_COLLECTION_SCHEMA = "type string, features array<string>"
_FEATURE_SCHEMA = "id variant, properties string, geometry string"
_GEOMETRY_SCHEMA = "type string, coordinates string"
_POLYGONS_SCHEMA = "array<array<array<array<double>>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_VALUE_KEY_COLUMNS = ["file_path", "value_no"]


class BoundaryFiles(NamedTuple):
    """The ``features`` of valid files, and ``(file_path, reason)`` rows for ``rejected`` files."""

    features: DataFrame
    rejected: DataFrame


def read_boundaries(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Return one row per feature in the valid files under ``path``, numbered within each file.

    ``polygons`` nests polygons, rings, positions and ``[lng, lat]``. A Polygon becomes a one-element
    array. Other geometry types yield null, as does any field that does not match its schema.
    """
    return read_boundary_files(spark, path, strict).features


def read_boundary_files(
    spark: SparkSession, path: str, strict: bool = False
) -> BoundaryFiles:
    """Read the files under ``path``, returning the parsed features and the rejected files.

    A valid file contains only whitespace, feature collections and standalone features such as those
    from :func:`write_features`. If ``strict``, it must contain exactly one collection.
    """
    raw_files = folders.recursive_reader(spark).text(path, wholetext=True)
    raw_files = raw_files.filter(
        F.col("_metadata.file_size") <= folders.get_max_partition_bytes(spark)
    )
    collections = _parse_collections(
        raw_files.selectExpr("_metadata.file_path", "value AS geojson"), "file_path"
    )
    collections = collections if strict else collections.filter("reason IS NULL")
    remaining = folders.list_files(spark, path).join(
        collections, "file_path", "left_anti"
    )
    remaining = Lookup(
        remaining.drop("modified_at"), "file_path", size=F.sum("file_size")
    )
    features = _listed(collections, "file_path")
    statuses = collections.drop("features").union(
        folders.find_empty_files(remaining.frame, "reason")
    )
    if remaining.metrics["size"]:
        split_features, split_statuses = _extract_features(
            read_json_children(spark, path, remaining), strict
        )
        unbalanced = remaining.frame.filter("file_size > 0").join(
            split_statuses, "file_path", "left_anti"
        )
        statuses = statuses.union(split_statuses).union(
            unbalanced.select("file_path", F.lit("malformed"))
        )
        features = features.union(split_features)
    return BoundaryFiles(
        _parse_features(features, "file_path"), statuses.filter("reason IS NOT NULL")
    )


def parse_boundaries(files: DataFrame) -> DataFrame:
    """Parse ``(file_name, geojson)`` rows as :func:`read_boundaries` does in strict mode."""
    return _parse_features(
        _listed(_parse_collections(files, "file_name"), "file_name"), "file_name"
    )


def find_unparsable_boundaries(files: DataFrame) -> DataFrame:
    """Return ``(file_name, reason)`` for each file that :func:`parse_boundaries` skips."""
    return (
        _parse_collections(files, "file_name")
        .filter("reason IS NOT NULL")
        .drop("features")
    )


def write_features(regions: DataFrame, path: str, *property_cols: str) -> None:
    """Overwrite ``path`` with one GeoJSON feature per line, adding ``property_cols`` as properties."""
    base_props = F.map_filter("properties", lambda name, _: ~name.isin(*property_cols))
    base_props = F.transform_values(base_props, lambda _, value: value.cast("variant"))
    extra_props = F.map_from_arrays(
        F.lit(list(property_cols)),
        F.array(*(F.col(c).cast("variant") for c in property_cols)),
    )
    is_polygon = F.col("geometry_type") == "Polygon"
    polygon = F.to_variant_object(F.get("polygons", 0))
    multipolygon = F.to_variant_object("polygons")
    coordinates = F.when(is_polygon, polygon).otherwise(multipolygon)
    feature = alias_columns(
        type=F.lit("Feature"),
        id=F.col("id"),
        properties=F.coalesce(F.map_concat(base_props, extra_props), extra_props),
        geometry=F.struct(
            *alias_columns(type=F.col("geometry_type"), coordinates=coordinates)
        ),
    )
    folders.safe_overwrite_writer(regions.select(feature), path).json(path)


def _parse_json(text: Column | str, schema: str) -> Column:
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def _is_single_json_value(text: Column) -> Column:
    # The JSON parser ignores anything after the first value. To detect trailing content, wrap the
    # text in an array followed by a sentinel: its own hash, which the text cannot contain.
    sentinel = F.sha1(text)
    values = _parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')), "array<string>"
    )
    return F.get(values, 1).eqNullSafe(sentinel)


def _is_collection(parsed: Column) -> Column:
    return (
        parsed["type"].eqNullSafe("FeatureCollection") & parsed["features"].isNotNull()
    )


def _parse_collections(files: DataFrame, source_col: str) -> DataFrame:
    """Return each file's ``features``, or the ``reason`` it is not a valid collection."""
    text = F.ltrim("geojson", F.lit("\ufeff \t\r\n"))
    is_collection = text.startswith("{") & _is_collection(F.col("collection"))
    reason = F.when(~_is_single_json_value(text), "malformed").when(
        ~is_collection, "not_a_collection"
    )
    parsed = files.select(
        source_col,
        "geojson",
        prevent_pushdown(_parse_json(text, _COLLECTION_SCHEMA)).alias("collection"),
    )
    return parsed.select(source_col, "collection.features", reason.alias("reason"))


def _listed(collections: DataFrame, source_col: str) -> DataFrame:
    valid_collections = collections.filter("reason IS NULL")
    return valid_collections.select(
        source_col, F.posexplode("features").alias("feature_no", "text")
    )


def _extract_features(children: DataFrame, strict: bool) -> tuple[DataFrame, DataFrame]:
    """Return ``(file_path, feature_no, text)`` rows for valid files, and every file's ``reason``."""
    children = checkpoint(children).frame
    values = with_running_totals(
        _parse_top_level_values(children), _VALUE_KEY_COLUMNS, after=F.col("n_features")
    )
    values = values.withColumn("before", F.col("after") - F.col("n_features"))
    statuses = Lookup(_validate_files(children, values, strict), "file_path")
    values = statuses.join(values).filter("reason IS NULL")
    values = values.selectExpr(
        *_VALUE_KEY_COLUMNS, "is_feature", "series", "before - first AS before"
    )
    valid_children = Lookup(values, *_VALUE_KEY_COLUMNS).join(children)

    matching_run_sql = (
        "get(filter(series, run -> child_no BETWEEN run.first AND run.last), 0)"
    )
    members = valid_children.withColumn("run", F.expr(matching_run_sql)).filter(
        "run IS NOT NULL"
    )
    members = members.selectExpr(
        "file_path", "before + run.at + child_no - run.first", "child"
    )
    non_objects = values.selectExpr("file_path", "before", "inline(series)").filter(
        "first IS NULL"
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("child_no", F.expr("child || gap AS text")))
    )
    standalone_features = valid_children.filter("is_feature").groupBy(
        "file_path", "before"
    )
    features = (
        standalone_features.agg(
            F.array_join(sorted_fragments["text"], "").alias("text")
        )
        .union(members)
        .union(non_objects.selectExpr("file_path", "before + at", "NULL"))
    )
    features = features.selectExpr("file_path", "int(before) AS feature_no", "text")
    return features, statuses.frame.select("file_path", "reason")


def _parse_top_level_values(children: DataFrame) -> DataFrame:
    """Parse the frame of each top-level value to get its validity, type and feature positions.

    Each entry in a collection's ``series`` maps children ``first`` to ``last`` to the features
    starting at position ``at``. A non-object array element has a position but no children.
    """
    run_ends = children.filter(F.col("value_no") > 0).filter(
        ~F.col("gap").rlike(rf"\A{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}\z")
    )
    run_start = (
        F.lag("child_no").over(
            Window.partitionBy(_VALUE_KEY_COLUMNS).orderBy("child_no")
        )
        + 1
    )
    # Consecutive children are valid only in an array. Appending an empty object preserves that rule.
    range_sql = """format_string('{"first":%d,"last":%d}', first, child_no)"""
    placeholder_sql = (
        f"if(child = '', '', {range_sql} || if(child_no > first, ',{{}}', ''))"
    )
    sorted_fragments_sql = (
        f"sort_array(collect_list(struct(child_no, {placeholder_sql} || gap AS text)))"
    )
    frames = run_ends.withColumn("first", run_start).groupBy(_VALUE_KEY_COLUMNS)
    frames = frames.agg(F.expr(f"array_join({sorted_fragments_sql}.text, '') AS frame"))

    def append_run(acc: Column, run: Column) -> Column:
        entry = F.struct(
            acc["n_features"].alias("at"),
            *alias_columns(first=run.first, last=run.last),
        )
        count = acc["n_features"] + F.coalesce(run.last - run.first + 1, F.lit(1))
        return F.struct(
            *alias_columns(
                n_features=count, series=F.array_append(acc["series"], entry)
            )
        )

    parsed = F.col("parsed")
    runs = F.when(_is_collection(parsed), F.array_remove(parsed["features"], "{}"))
    runs = F.transform(
        runs.otherwise(F.array()), lambda x: _parse_json(x, "first long, last long")
    )
    acc_schema = "struct<n_features: long, series: array<struct<at: long, first: long, last: long>>>"
    metadata_cols = alias_columns(
        is_valid=_is_single_json_value(F.col("frame")),
        is_collection=_is_collection(parsed),
        is_feature=parsed["type"].eqNullSafe("Feature"),
        listed=F.aggregate(
            runs, F.expr("struct(0, array())").cast(acc_schema), append_run
        ),
    )
    values = frames.withColumn(
        "parsed", prevent_pushdown(_parse_json("frame", _COLLECTION_SCHEMA))
    ).select(*_VALUE_KEY_COLUMNS, *metadata_cols)
    n_features_sql = "listed.n_features + int(is_feature) AS n_features"
    return values.selectExpr("*", "listed.series", n_features_sql).drop("listed")


def _validate_files(children: DataFrame, values: DataFrame, strict: bool) -> DataFrame:
    """Return each file's rejection ``reason``, if any, and its ``first`` feature's global index."""
    is_valid = (
        F.when(
            F.col("value_no") == 0, F.col("gap").rlike(rf"\A{_WHITESPACE_PATTERN}\z")
        )
        .when(F.col("child") != "", _is_single_json_value(F.col("child")))
        .alias("is_valid")
    )
    type_check_sql = (
        "is_collection AND value_no = 1" if strict else "is_collection OR is_feature"
    )
    checks = values.selectExpr(
        "file_path", "is_valid", f"{type_check_sql} AS fits", "before"
    )
    checks = checks.unionByName(
        children.select("file_path", is_valid), allowMissingColumns=True
    )
    reason = F.when(~F.bool_and("is_valid") | (F.count("fits") == 0), "malformed")
    reason = reason.when(~F.bool_and("fits"), "not_a_collection")
    return checks.groupBy("file_path").agg(
        *alias_columns(reason=reason, first=F.min("before"))
    )


def _parse_features(features: DataFrame, source_col: str) -> DataFrame:
    geometry_type = F.col("geometry.type")
    coordinates = F.col("geometry.coordinates")
    wrapped_polygon = F.concat(F.lit("["), coordinates, F.lit("]"))
    polygons = F.when(geometry_type == "Polygon", wrapped_polygon).when(
        geometry_type == "MultiPolygon", coordinates
    )
    raw_id = F.col("feature.id")
    return (
        features.withColumn("feature", _parse_json("text", _FEATURE_SCHEMA))
        .withColumn("geometry", _parse_json("feature.geometry", _GEOMETRY_SCHEMA))
        .select(
            source_col,
            "feature_no",
            F.when(
                F.schema_of_variant(raw_id) == "BIGINT", raw_id.cast("bigint")
            ).alias("id"),
            _parse_json("feature.properties", "map<string, string>").alias(
                "properties"
            ),
            geometry_type.alias("geometry_type"),
            _parse_json(polygons, _POLYGONS_SCHEMA).alias("polygons"),
        )
    )
