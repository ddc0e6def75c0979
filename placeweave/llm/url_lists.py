"""Classify captures against the URL blocklist and allowlist in effect at fetch time.

Domain ownership changes, so the current list would misclassify an old crawl. The list is therefore
a change log that is converted to validity intervals and matched to captures with an as-of join.
The join range-partitions and sorts intervals and captures together, so its cost is linear even
when one host has a third of the captures or one pattern changes frequently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.llm.support import build_lookup, store
from placeweave.operators.ordering import with_row_number, with_running_totals

# In ascending priority, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"


def extract_url_host(url: Column | str) -> Column:
    """Extract the lowercase host without user info, port or trailing dot; empty if missing."""
    return F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("*."))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a log ``(pattern, listed_at, action, category, expires_at)`` to disjoint intervals.

    A "block" or "allow" is valid over ``[valid_from, valid_to)``. It ends at its expiry or at the
    pattern's next entry (such as a "remove"), whichever is earlier; ``valid_to`` is null if neither
    exists. Entries are deduplicated, and those without a host, date or known action are ignored.
    """
    priority = F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
    never_expires = F.col("expires_at").isNull()
    entry = F.struct(
        *alias_columns(strength=priority, lasting=never_expires),
        "expires_at",
        "category",
    )
    pattern = F.concat_ws(
        "/", extract_url_host("pattern"), _split_path_segments("pattern")
    )
    events = store(
        entries.filter(
            (priority > 0)
            & (extract_url_host("pattern") != "")
            & F.isnotnull("listed_at")
        )
        .groupBy(*alias_columns(pattern=pattern, valid_from=F.col("listed_at")))
        .agg(F.max(entry).alias("entry"))
    )
    events = store(
        with_row_number(events.frame, ["pattern", "valid_from"], "number")
    ).frame
    next_events = events.selectExpr(
        "pattern", "number - 1 AS number", "valid_from AS replaced_at"
    )
    return (
        events.join(next_events, ["pattern", "number"], "left")
        .select(
            "pattern",
            "valid_from",
            F.least("entry.expires_at", "replaced_at").alias("valid_to"),
            F.lit(list(ACTIONS))[F.col("entry.strength") - 1].alias("action"),
            "entry.category",
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify rows by ``url`` and ``fetched_at``, returning each in a ``capture`` struct.

    The pattern ``example.org/a`` matches that host and its subdomains, and the path ``/a`` and its
    subpaths; scheme, port, query and fragment are ignored. Among the entries valid at
    ``fetched_at``, the longest host takes precedence, then the longest path. The output includes
    that entry's interval, and ``blocked`` indicates whether its action is "block".

    A capture without a host or timestamp matches no entry and is not blocked. Duplicate rows are
    preserved. Nesting the input in ``capture`` avoids column name collisions. Empty input returns
    no rows, and an empty list blocks nothing.
    """
    intervals = store(
        build_validity_intervals(entries),
        labels=F.max(F.size(_split_host_labels("pattern"))),
        segments=F.max(F.size(F.split("pattern", "/")) - 1),
    )
    keyed_captures = captures.select(
        alias_columns(capture=F.struct("*"), visit=F.struct("url", "fetched_at"))
    )
    # Cap candidate depth at that of the deepest listed pattern, since nothing deeper can match.
    max_depths = (intervals.metrics[name] or 0 for name in ("labels", "segments"))
    candidates = _generate_candidate_patterns(
        keyed_captures.select("visit").distinct(), *max_depths
    )
    candidates = build_lookup(
        intervals.frame.select("pattern").distinct(), "pattern"
    ).join(candidates)
    entry = F.struct("specificity", *intervals.frame.columns)
    best_matches = (
        _join_as_of(candidates, intervals.frame)
        .groupBy("visit")
        .agg(F.max(entry).alias("entry"))
    )
    best_matches = best_matches.select("visit", "entry.*").drop("specificity")
    classified = build_lookup(best_matches, "visit").join(
        keyed_captures, how="left", skewed=False
    )
    return classified.selectExpr(
        "capture", "action <=> 'block' AS blocked", *intervals.frame.columns
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the rows that :func:`classify_captures` marks as blocked, preserving all columns."""
    return (
        classify_captures(captures, entries).filter("NOT blocked").select("capture.*")
    )


def _split_host_labels(url: str) -> Column:
    return F.split(extract_url_host(url), r"\.")


def _split_path_segments(url: str) -> Column:
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    decoded_path = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.array_remove(F.split(F.coalesce(decoded_path, path), "/"), "")


def _generate_candidate_patterns(
    visits: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Generate each visit's combinations of host suffix and path prefix, up to the given depths."""
    return (
        visits.filter(
            (extract_url_host("visit.url") != "") & F.isnotnull("visit.fetched_at")
        )
        .withColumns(
            {
                "labels": _split_host_labels("visit.url"),
                "segments": _split_path_segments("visit.url"),
            }
        )
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max(max_labels, 1)}))) AS m"
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(size(segments), {max_segments}))) AS n"
        )
        .selectExpr(
            "visit",
            "concat_ws('/', array_join(slice(labels, -m, m), '.'), slice(segments, 1, n)) pattern",
            "array(m, n) AS specificity",
        )
    )


def _join_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to the interval of its pattern that contains its fetch time.

    A running count of intervals, ordered by pattern and time, assigns each interval a sequence
    number and gives each candidate the number of the most recent interval.
    """
    interval_starts = intervals.selectExpr("*", "valid_from AS time", "1 AS opens")
    visits = candidates.selectExpr("*", "visit.fetched_at AS time", "0 AS opens")
    events = store(interval_starts.unionByName(visits, allowMissingColumns=True)).frame
    sort_keys = ["pattern", "time", F.desc("opens"), "visit"]
    timeline = store(
        with_running_totals(events, sort_keys, number=F.col("opens"))
    ).frame
    numbered_intervals = timeline.filter("opens = 1").select(
        "number", *intervals.columns
    )
    return (
        build_lookup(numbered_intervals, "pattern", "number")
        .join(timeline.filter("opens = 0").select("number", *candidates.columns))
        .filter("valid_to IS NULL OR visit.fetched_at < valid_to")
    )
