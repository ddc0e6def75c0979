"""A splittable reader for headerless CSV files with multiline quoted fields.

A task that starts mid-file doesn't know whether it is inside a quoted field. However, a line's state
transition depends only on the line itself: ``opens`` is whether it ends inside quotes when it starts
outside, and ``stays`` is whether it does when it starts inside. Composing these transitions over the
lines of each split, then over the splits of each file, gives every line's actual quote state.
Unlike counting quotes, this handles stray quotes such as the one in ``5" nail``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns, prevent_pushdown
from placeweave.operators.joins import Lookup
from placeweave.sources.lines import line_order
from placeweave.workspace import checkpoint

# The CSV dialect of edge and gazetteer files: quotes are doubled and no field is trimmed.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Use a null marker that never occurs in the data to distinguish quoted empty strings from nulls.
_READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\0"}
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_ENDS_IN_OPEN_FIELD = rf'\A(?:(?:{_OPEN_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_FIELD}\z'
_SPLIT_KEYS = ["file_path", "split"]


def read_csv(
    spark: SparkSession, path: str, fields: str, partition_fields: str = ""
) -> DataFrame:
    """Read CSV files with a ``line_order`` column. Malformed fields become null.

    ``partition_fields`` declares the partition columns. Line breaks in quoted fields are preserved;
    files that contain them must end their rows with LF or CRLF. An unclosed quote corrupts only its
    own line. Detecting multiline fields takes an extra scan, and only files with them are shuffled.
    """
    lines = spark.read.schema(_build_schema("value string", partition_fields))
    multiline_files = (
        lines.text(path)
        .filter(_opens_quoted_field(F.col("value")))
        .select("_metadata.file_path")
    )
    multiline_files = Lookup(multiline_files.distinct(), "file_path")
    csv_df = read_csv_lines(spark, path, fields, partition_fields)
    if not multiline_files.rows:
        return csv_df

    def join_multiline_files(df: DataFrame, how: str) -> DataFrame:
        keyed_df = df.withColumn("file_path", F.col("line_order.file_path"))
        return multiline_files.join(keyed_df, how=how).drop("file_path")

    lines = lines.text(path, lineSep="\n").withColumn("line_order", line_order())
    records = _merge_multiline_records(join_multiline_files(lines, "left_semi")).filter(
        F.col("value").rlike(r"[^\x00- ]")
    )
    parsed = F.from_csv(F.regexp_replace("value", r"\r\z", ""), fields, _READ_OPTIONS)
    reparsed_df = (
        records.withColumn("value", prevent_pushdown(parsed))
        .select("*", "value.*")
        .select(csv_df.columns)
    )
    return join_multiline_files(csv_df, "left_anti").union(reparsed_df)


def read_csv_lines(
    spark: SparkSession, path: str | list[str], fields: str, partition_fields: str = ""
) -> DataFrame:
    """Like :func:`read_csv`, but in a single scan, for files known to have one row per line."""
    df = spark.read.options(**_READ_OPTIONS).csv(
        path, _build_schema(fields, partition_fields)
    )
    return df.withColumn("line_order", line_order())


def _build_schema(fields: str, partition_fields: str) -> str:
    return f"{fields}, {partition_fields}" if partition_fields else fields


def _opens_quoted_field(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_IN_OPEN_FIELD)


def _stays_in_quoted_field(line: Column) -> Column:
    return ~line.contains('"') | F.concat(F.lit('"'), line).rlike(_ENDS_IN_OPEN_FIELD)


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``opens`` and ``stays`` with the cumulative transition up to and including each row.

    A transition preserves the state, toggles it, or resets it to a constant. The current state is
    therefore the last reset value (or the initial state), XORed with the parity of later toggles.
    """
    opens = F.col("opens")
    stays = F.col("stays")
    flipped = F.col("flipped")
    transitions = transitions.withColumn(
        "flipped", F.count_if(opens & ~stays).over(window) % 2 == 1
    )
    last_reset = F.last(
        F.when(opens == stays, opens != flipped), ignorenulls=True
    ).over(window)
    initial_states = {"opens": F.lit(False), "stays": F.lit(True)}
    composed = {
        name: F.coalesce(last_reset, initial) != flipped
        for name, initial in initial_states.items()
    }
    return transitions.withColumns(composed).drop("flipped")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record's lines into one ``value``, keeping the first line's ``line_order``."""
    split_window = Window.partitionBy(_SPLIT_KEYS).orderBy("row")
    transitions = lines.select(
        "*",
        "line_order.file_path",
        "line_order.row",
        *alias_columns(split=F.col("line_order.file_block_start")),
        *alias_columns(
            opens=_opens_quoted_field(F.col("value")),
            stays=_stays_in_quoted_field(F.col("value")),
        ),
    )

    def build_line_state(state_col: str, initial_state: bool) -> Column:
        was_open = F.lag(state_col, 1, initial_state).over(split_window)
        n_ended = F.count_if(~F.col(state_col)).over(split_window)
        return F.struct(
            *alias_columns(was_open=was_open, is_open=F.col(state_col), n_ended=n_ended)
        )

    # Compute each line's state for both cases: its split starts outside quotes, or inside them.
    candidate_states = F.array(
        build_line_state("opens", False), build_line_state("stays", True)
    )
    transitions = checkpoint(
        _accumulate_quote_state(transitions, split_window).withColumn(
            "courses", candidate_states
        )
    ).frame
    resolved_lines = (
        Lookup(_entries(transitions), *_SPLIT_KEYS)
        .join(transitions, skewed=False)
        .withColumn("at", F.expr("courses[entry]"))
        .withColumn("record", F.expr("n_before + at.n_ended + int(at.is_open)"))
    )
    is_multiline = F.expr("(at.was_open OR at.is_open) AND record <= n_records")
    record_lines = F.sort_array(F.collect_list(F.struct("split", "row", "value")))[
        "value"
    ]
    merged_records = (
        resolved_lines.filter(is_multiline)
        .groupBy("file_path", "record", *lines.drop("value", "line_order").columns)
        .agg(
            *alias_columns(
                value=F.array_join(record_lines, "\n"), line_order=F.min("line_order")
            )
        )
    )
    return (
        resolved_lines.filter(~is_multiline)
        .select(lines.columns)
        .union(merged_records.select(lines.columns))
    )


def _entries(transitions: DataFrame) -> DataFrame:
    """Return each split's initial quote state and record counts.

    ``entry`` is 1 if the split starts inside quotes. ``n_before`` counts the records completed in
    earlier splits, and ``n_records`` those in the whole file.
    """
    file_window = Window.partitionBy("file_path").orderBy("split")
    splits = transitions.groupBy(_SPLIT_KEYS).agg(
        F.max_by("courses", "row").alias("last")
    )
    splits = splits.selectExpr(
        "*", "last[0].is_open AS opens", "last[1].is_open AS stays"
    )
    initial_state = F.lag("opens", 1, False).over(file_window).cast("int")
    n_ended = F.expr("last[entry].n_ended")
    counts = alias_columns(
        n_before=F.sum(n_ended).over(file_window) - n_ended,
        n_records=F.sum(n_ended).over(Window.partitionBy("file_path")),
    )
    return (
        _accumulate_quote_state(splits, file_window)
        .withColumn("entry", initial_state)
        .select(*_SPLIT_KEYS, "entry", *counts)
    )
