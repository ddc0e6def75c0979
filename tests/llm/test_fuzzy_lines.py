"""Test fuzzy line deduplication against all-pairs Jaccard similarity."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from placeweave.llm import fuzzy_lines
from placeweave.llm.fuzzy_lines import drop_similar_lines
from placeweave.llm.line_sketches import LineSimilarity
from placeweave.llm.queries import distinct_lines
from placeweave.llm.support import build_lookup
from placeweave.workspace import settings
from tests.helpers import assert_rows, frame, rows
from tests.llm.corpora import (
    documents,
    random_text,
    read_table_rows,
    tables,
    with_substitutions,
)


def shingles(line: str) -> set[str]:
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def jaccard_similarity(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def reference_line_dedup(docs: list[tuple]) -> list[tuple]:
    shingle_sets = {
        line: shingles(line)
        for _, text in docs
        for line in text.split("\n")
        if line.strip()
    }
    groups = {line: frozenset([line]) for line in shingle_sets}
    for a, b in combinations(
        sorted(shingle_sets, key=lambda line: len(shingle_sets[line])), 2
    ):
        if (
            len(shingle_sets[a]) >= 0.8 * len(shingle_sets[b])
            and jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if line not in groups or groups[line] not in seen:
                retained_lines.append(line)
                seen.add(groups.get(line))
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return result


def test_query_matches_brute_force(spark):
    expected = reference_line_dedup(
        read_table_rows("sf0.001", "documents", "doc_id", "text")
    )
    assert_rows(distinct_lines(spark, tables("sf0.001")), expected)


def test_similarity_counts_characters_rather_than_bytes(spark):
    lines = [
        "short",
        "shorts",
        "é\U0001f600" * 9,
        "日本語の行です、これは" * 2,
        random_text(1, 30),
        random_text(1, 33),
    ]
    pairs = [(left, right) for left in lines for right in (*lines, left + "語")]
    pairs_df = frame(spark, "a string, b string", pairs)
    pairs_df = pairs_df.select("*", LineSimilarity().jaccard("a", "b"))
    assert_rows(
        pairs_df,
        [(a, b, jaccard_similarity(shingles(a), shingles(b))) for a, b in pairs],
    )


def test_lsh_recall_is_high_at_threshold_and_bitmaps_have_no_false_negatives(spark):
    lines = [random_text(n, 3 + n % 90) for n in range(3000)]
    pairs = [(line, line[: 8 + (len(line) - 7) * 4 // 5]) for line in lines]
    assert min(jaccard_similarity(shingles(a), shingles(b)) for a, b in pairs) >= 0.8
    similarity = LineSimilarity()
    side_dfs = [
        frame(spark, "pair long, text string", list(enumerate(side)))
        for side in zip(*pairs)
    ]
    a, b = (
        similarity.buckets(df, "pair").join(similarity.bitmaps(df, "pair"), "pair")
        for df in side_dfs
    )
    sketches_df = a.alias("a").join(b.alias("b"), "pair")
    shares_bucket = F.arrays_overlap("a.buckets", "b.buckets")
    bucket_hits, bitmap_hits = zip(
        *rows(
            sketches_df.select(
                shares_bucket, similarity.may_be_alike("a.bitmap", "b.bitmap")
            )
        )
    )
    assert all(bitmap_hits) and sum(bucket_hits) >= 0.99 * len(pairs)


def test_dense_clusters_and_chains_without_broadcasts(spark, as_if_huge):
    rng = random.Random(0)
    cluster = [
        with_substitutions(
            random_text(1, 80), *rng.sample(range(80), rng.randint(1, 6))
        )
        for _ in range(150)
    ]
    chain = [with_substitutions(random_text(2, 60), *range(n)) for n in range(0, 60, 2)]
    docs = list(enumerate([random_text(1, 80), *cluster, *chain]))
    assert_rows(drop_similar_lines(documents(spark, docs)), reference_line_dedup(docs))


def test_oversized_buckets_do_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_CROWD", 2)
    docs = [
        (
            n,
            f"{random_text(n % 70 + 2, 4)} {random_text(1, 25)} {random_text(n + 100, n % 5)}",
        )
        for n in range(300)
    ]
    expected = reference_line_dedup(docs)
    assert 50 < sum(row[2] for row in expected) < 250
    assert_rows(drop_similar_lines(documents(spark, docs)), expected)


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    original_fn, captured = fuzzy_lines._meetings, []
    monkeypatch.setattr(
        fuzzy_lines,
        "_meetings",
        lambda df: captured.append(original_fn(df)) or captured[0],
    )
    docs = [
        (n, f"{random_text(1, 12)} {random.Random(n).randbytes(9).hex()}")
        for n in range(16_000)
    ]
    assert (
        drop_similar_lines(documents(spark, docs)).filter("n_removed > 0").count() < 5
    )
    assert captured[0].count() < len(docs)


def test_lines_with_identical_shingles_match_regardless_of_length(spark):
    docs = [
        (n, (random_text(n // 2, 12) + " ") * (40 if n % 2 else 700)) for n in range(20)
    ]
    assert [row[2] for row in rows(drop_similar_lines(documents(spark, docs)))] == [
        0,
        1,
    ] * 10


def test_edge_cases(spark):
    long_line = random_text(3, 20_000)
    cases = [
        ((None, "a\nown"), (2, 1, "own")),
        ((1, None), (0, 0, None)),
        ((2, ""), (1, 0, "")),
        *[((3, "a\n\n \nb\n\na\n"), (7, 1, "a\n\n \nb\n\n"))] * 2,
        ((4, long_line), (1, 0, long_line)),
        ((5, with_substitutions(long_line, 0, 19_999)), (1, 1, "")),
    ]
    deduped_df = drop_similar_lines(documents(spark, [doc for doc, _ in cases]))
    assert_rows(deduped_df, [(doc[0], *expected) for doc, expected in cases])


def test_empty_input(spark):
    assert rows(drop_similar_lines(documents(spark, []))) == []


def test_deduplicates_lines_with_invalid_utf8(spark):
    # Simulate corruption by appending an unexpected continuation byte to each line.
    corrupt_rows = [(n, random_text(4, 30 + n).encode() + b"\x80") for n in range(2)]
    docs_df = frame(spark, "doc_id long, text binary", corrupt_rows)
    deduped_df = drop_similar_lines(
        docs_df.withColumn("text", F.col("text").cast("string"))
    )
    assert rows(deduped_df.select("doc_id", "n_removed")) == [(0, 0), (1, 1)]


def test_bitmap_size_estimate_is_close_to_actual_size(spark):
    lines_df = frame(
        spark, "line long, text string", [(n, random_text(n, 80)) for n in range(50)]
    )
    bitmaps = build_lookup(LineSimilarity().bitmaps(lines_df, "line"), "line")
    assert 176 <= bitmaps.metrics["bytes"] / bitmaps.rows <= 250


def test_signature_codegen_stays_under_jit_method_size_limit(spark, capsys):
    lines_df = spark.range(9).selectExpr("id AS line", "string(id) AS text")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        LineSimilarity().buckets(lines_df, "line").explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
