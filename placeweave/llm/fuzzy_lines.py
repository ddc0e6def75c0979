"""Fuzzy line deduplication using MinHash (Broder, 1997).

1. Compute a MinHash signature from each line's character shingles.
2. Assign distinct lines to the same LSH bucket if a whole band of their signatures matches.
3. Link lines in a bucket if the exact Jaccard similarity of their shingles meets the threshold.
4. Find connected components with a distributed union-find and keep the first line of each.

Buckets are not expanded into all pairs. Each line is first compared with the bucket's leader, which
resolves a large near-duplicate cluster in linear time. Lines still in different components are then
paired in a salted join with a bitmap filter, so no link within a bucket is missed. When a bucket has
many such lines, as happens with templated text, they are joined on their rarest shingles instead
(prefix filtering), which also misses no links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns, prevent_pushdown
from placeweave.graph.components import component_labels
from placeweave.llm.line_sketches import BITMAP_WORDS, LineSimilarity
from placeweave.llm.support import doc_key, build_lookup, store
from placeweave.operators.joins import HotKeys, Lookup
from placeweave.workspace import MaterializedTable

_LINE_HASH_COLUMNS = ("high", "low")
_MEMBER_COLUMNS = ["bucket", "line", "component", "indexes"]
# Assumed join fan-out per line in an unresolved bucket, used to size the salting.
_EXPECTED_OUTSIDERS = 5000
# Above this many lines outside a bucket's largest component, prefix filtering is cheaper than pairing.
_CROWD = 400


def drop_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``n_lines``, ``n_removed`` and the deduplicated ``text`` for each ``(doc_id, text)`` row.

    Lines are split on line feeds and compared without normalization. Each component keeps its first
    line, ordered by id (nulls last) and then position; duplicates within a document are removed too.

    Blank lines are always kept. A null text stays null and has no lines. Rows with the same id and
    text count as one document and get the same result; ties on id are broken by a digest of the text.
    Lines are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    docs = docs.select("doc_id", "text")
    signatures = _compute_line_signatures(docs, similarity)
    members = _bucket_members(signatures)
    # Only a line that has an exact duplicate or shares a bucket can be removed.
    bucketed_lines = (
        members.frame.select("line").distinct().withColumn("compared", F.lit(True))
    )
    candidates = signatures.join(bucketed_lines, "line", "left").filter(
        "copies > 1 OR compared"
    )
    occurrences = store(
        build_lookup(
            candidates.select(*_LINE_HASH_COLUMNS, "line", "compared"),
            *_LINE_HASH_COLUMNS,
        )
        .join(
            _explode_lines(
                docs.select(prevent_pushdown(doc_key()).alias("key"), "text"), "key"
            )
        )
        .selectExpr("key", "line_no", "line", "if(compared, text, NULL) AS text")
    )
    texts = (
        occurrences.frame.filter("text IS NOT NULL").select("line", "text").distinct()
    )
    components = _find_line_components(members, build_lookup(texts, "line"), similarity)
    duplicates = _find_duplicate_occurrences(_with_component(occurrences, components))

    keyed_docs = docs.select(prevent_pushdown(doc_key()).alias("key"), "text")
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    return (
        duplicates.join(keyed_docs, how="left", skewed=False)
        .withColumn("lines", F.split("text", "\n"))
        .selectExpr(
            "key.doc_id",
            "bigint(zeroifnull(array_size(lines))) AS n_lines",
            "bigint(zeroifnull(array_size(removed))) AS n_removed",
            f"if(removed IS NULL, text, array_join({remaining_lines_sql}, '\\n')) AS text",
        )
    )


def _explode_lines(docs: DataFrame, *key_columns: str) -> DataFrame:
    """Explode documents into one row per non-blank line, with its ``text`` and two 64-bit hashes."""
    lines = docs.select(
        *key_columns, F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    hash_columns = {
        name: F.xxhash64(F.lit(name), "text") for name in _LINE_HASH_COLUMNS
    }
    is_blank = F.expr("text < '!' AND btrim(text, ' \\t\\r') = ''")
    return lines.filter(~is_blank).withColumns(hash_columns)


def _compute_line_signatures(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each distinct line's id (``line``), hash, occurrence count (``copies``) and ``buckets``."""
    distinct_lines = (
        _explode_lines(docs)
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(*alias_columns(copies=F.count("*"), text=F.first("text")))
    )
    signatures = similarity.buckets(distinct_lines, *_LINE_HASH_COLUMNS, "copies")
    return store(signatures.withColumn("line", F.monotonically_increasing_id())).frame


def _bucket_members(signed: DataFrame) -> MaterializedTable:
    """Return ``(bucket, line, leader)`` rows for shared buckets; the leader is the most frequent line."""
    entries = signed.select("line", "copies", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1").drop("count")
    members = store(build_lookup(shared_buckets, "bucket").join(entries))
    leader = F.max(F.struct("copies", "line"))["line"].alias("leader")
    leaders = build_lookup(members.frame.groupBy("bucket").agg(leader), "bucket")
    return store(leaders.join(members).drop("copies"))


def _find_line_components(
    members: MaterializedTable, texts: Lookup, similarity: LineSimilarity
) -> Lookup:
    """Return the connected ``component`` of each ``node`` that is linked to another line."""
    bitmaps = build_lookup(similarity.bitmaps(texts.frame, "line"), "line")
    non_leaders = members.frame.filter("line != leader")
    pairs = bitmaps.join_ends(_distinct_pairs(non_leaders, "line", "leader"))
    links = _verify_pairs(
        _filter_pairs_by_bitmap(pairs, "src_bitmap", "dst_bitmap", similarity),
        texts,
        similarity,
    )
    components = build_lookup(component_labels(links.frame), "node")

    non_leaders = _with_component(non_leaders, components).withColumn(
        "indexes", F.lit(True)
    )
    unresolved = _find_unresolved_members(non_leaders, bitmaps)
    if not unresolved.rows:
        return components
    if unresolved.metrics["crowded"]:
        unresolved = _find_unresolved_members(
            _split_oversized_buckets(unresolved.frame, texts, similarity), bitmaps
        )
    pairs = _filter_pairs_by_bitmap(
        _meetings(unresolved), "bitmap", "other_bitmap", similarity
    )
    extra_links = _verify_pairs(
        _distinct_pairs(pairs, "line", "other", "sizes"), texts, similarity
    )
    if not extra_links.rows:
        return components
    return build_lookup(component_labels(links.frame.union(extra_links.frame)), "node")


def _find_unresolved_members(members: DataFrame, bitmaps: Lookup) -> MaterializedTable:
    """Return members of buckets with multiple components, flagging those ``inside`` the largest."""
    members = store(members.select(_MEMBER_COLUMNS))
    component_stats = members.frame.groupBy("bucket", "component")
    component_stats = component_stats.agg(
        *alias_columns(size=F.count("*"), indexes=F.bool_or("indexes"))
    )
    largest = F.max(F.struct("size", "component"))["component"]
    n_outside_largest = F.sum("size") - F.max("size")
    bucket_stats = component_stats.groupBy("bucket").agg(
        *alias_columns(
            largest=largest, outsiders=n_outside_largest, indexed=F.bool_or("indexes")
        )
    )
    unresolved = build_lookup(
        bucket_stats.filter("outsiders > 0 AND indexed"), "bucket"
    ).join(members)
    flags = alias_columns(
        inside=F.expr("component = largest"), is_crowded=F.col("outsiders") > _CROWD
    )
    unresolved = bitmaps.join(unresolved.select(*_MEMBER_COLUMNS, *flags), skewed=False)
    return store(unresolved, crowded=F.count_if("is_crowded"))


def _split_oversized_buckets(
    members: DataFrame, texts: Lookup, similarity: LineSimilarity
) -> DataFrame:
    """Return the members with lines from oversized buckets rebucketed by their rarest shingles.

    The new buckets cover all links among these lines, so other buckets treat them as one component.
    """
    hot_bucket_lines = build_lookup(
        members.filter("is_crowded").select("line", "component").distinct(), "line"
    )
    prefixes = similarity.rarest_shingles(
        texts.join(hot_bucket_lines.frame, skewed=False), "line"
    )
    remaining = hot_bucket_lines.join(
        members.filter("NOT is_crowded"), how="left", prefix="crowd_", skewed=False
    )
    remaining = remaining.withColumn(
        "component", F.expr("nvl2(crowd_component, -1, component)")
    )
    return remaining.select(_MEMBER_COLUMNS).union(
        hot_bucket_lines.join(prefixes, skewed=False).select(_MEMBER_COLUMNS)
    )


def _meetings(unsettled: MaterializedTable) -> DataFrame:
    """Pair each member with every smaller, indexed ``other`` line of another component in its bucket.

    The join key prevents pairs within a bucket's largest component from being generated at all.
    """
    indexed_members = unsettled.frame.filter("indexes").selectExpr(
        "bucket",
        "explode(if(inside, array(false), array(false, true))) AS inside",
        "line AS other",
        "component AS other_component",
        "bitmap AS other_bitmap",
    )
    size, other_size = (
        F.col(name)[BITMAP_WORDS] for name in ("bitmap", "other_bitmap")
    )
    is_smaller = (other_size < size) | (other_size == size) & F.expr("other < line")
    pairs = HotKeys(unsettled, ["bucket", "inside"], fan_out=_EXPECTED_OUTSIDERS).join(
        [indexed_members], "inner"
    )
    return pairs.filter(F.expr("component != other_component") & is_smaller)


def _distinct_pairs(
    rows: DataFrame, id_column: str, other: str, *extra_columns: str
) -> DataFrame:
    endpoints = alias_columns(
        src=F.least(id_column, other), dst=F.greatest(id_column, other)
    )
    return rows.select(*endpoints, *extra_columns).distinct()


def _filter_pairs_by_bitmap(
    pairs: DataFrame, bitmap: str, other: str, similarity: LineSimilarity
) -> DataFrame:
    """Keep pairs that pass the bitmap filter and add their combined shingle count as ``sizes``."""
    return pairs.filter(similarity.may_be_alike(bitmap, other)).withColumn(
        "sizes", similarity.sizes(bitmap, other)
    )


def _verify_pairs(
    pairs: DataFrame, texts: Lookup, similarity: LineSimilarity
) -> MaterializedTable:
    is_similar = (
        similarity.jaccard("src_text", "dst_text", F.col("sizes"))
        >= similarity.threshold
    )
    # Pairs are small but expensive to verify, so partition by row count rather than byte size.
    n_tasks = 2 * pairs.sparkSession.sparkContext.defaultParallelism
    pairs = pairs.select("src", "dst", "sizes").repartition(
        n_tasks, F.xxhash64("src", "dst")
    )
    # A projection computes each shingle set once, whereas a filter would recompute it.
    evaluated = texts.join_ends(pairs).select("src", "dst", is_similar.alias("close"))
    evaluated = store(evaluated, links=F.count_if("close"))
    return MaterializedTable(
        evaluated.frame.filter("close").drop("close"),
        {"rows": evaluated.metrics["links"]},
    )


def _with_component(
    rows: DataFrame | MaterializedTable, components: Lookup
) -> DataFrame:
    labelled = components.join(rows, "line", how="left")
    return labelled.withColumn("component", F.coalesce("component", "line"))


def _find_duplicate_occurrences(occurrences: DataFrame) -> Lookup:
    """Map each document ``key`` to the line numbers that are not their component's first occurrence."""
    positions = store(occurrences.select("component", "key", "line_no"))
    position = F.struct("key", "line_no")
    # Store the first position as two 64-bit hashes to keep the lookup table small.
    hash_columns = {
        name: F.xxhash64(F.lit(name), F.min(position)) for name in _LINE_HASH_COLUMNS
    }
    first_positions = build_lookup(
        positions.frame.groupBy("component").agg(*alias_columns(**hash_columns)),
        "component",
    )
    high_matches, low_matches = (
        F.xxhash64(F.lit(name), position) == F.col(name) for name in _LINE_HASH_COLUMNS
    )
    duplicates = first_positions.join(positions).filter(~(high_matches & low_matches))
    return build_lookup(
        duplicates.groupBy("key").agg(F.collect_set("line_no").alias("removed")), "key"
    )
