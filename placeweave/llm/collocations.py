"""Mine collocations by language: phrases whose words occur together far more often than apart.

A phrase's score is its minimum Dice coefficient over all split points, in millionths. Counts are
exact, cover the whole corpus and are computed from its prefix-free parse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.llm.prefix_free import build_chunk_dictionary, frequent_phrases
from placeweave.llm.support import build_lookup, store, encode_utf8
from placeweave.operators.ordering import with_row_number
from placeweave.workspace import scratch_tables

UNKNOWN_LANGUAGE = "und"


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_percent: int = 80,
) -> DataFrame:
    """Return all collocations in ``(lang, text)`` rows as ``(lang, phrase, a, l, r, n, score)``.

    Text is lower-cased (A-Z only), split into clauses at ``.,;:!?`` and line breaks, and tokenized
    on spaces and tabs. A candidate has 2 to ``max_words`` words and a count ``a``, including
    overlaps, of at least ``min_count``. ``l`` and ``r`` are the counts of its two parts at the split
    with the lowest ``score`` (the first on a tie), and ``n`` is its language's total word count.
    A candidate is dropped if a longer one containing it has at least ``subsumption_percent``
    percent of its count.

    Null text is treated as empty and a null language as "und". Duplicate rows are each counted,
    other columns are ignored and empty input returns no rows. Text of any length is parsed in full,
    one megabyte of clauses at a time.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1")
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    with scratch_tables() as parse_tables:
        dictionary = build_chunk_dictionary(
            docs.select(
                alias_columns(lang=encode_utf8(lang), text=encode_utf8("text"))
            ),
            max_words,
        )
    phrase_counts = frequent_phrases(dictionary, max_words, min_count)
    word_totals = build_lookup(
        dictionary.groupBy("lang").agg(F.expr("sum(owned * frequency) AS n")), "lang"
    )
    # Release the parse tables: they are about the size of the corpus, and their results are materialized.
    for table in parse_tables:
        table.release()
    phrase_counts = phrase_counts.withColumn("phrase", F.col("phrase").cast("string"))
    candidates = phrase_counts.filter("n_words > 1").withColumnRenamed("frequency", "a")
    scored = _select_weakest_split(
        _drop_subsumed_phrases(candidates, subsumption_percent), phrase_counts
    )
    return word_totals.join(scored).select(
        F.col("lang").cast("string"), "phrase", "a", "l", "r", "n", "score"
    )


def top_collocations(collocations: DataFrame, per_language: int = 2000) -> DataFrame:
    """Return each language's top phrases with their ``rank`` by score, then count, then byte order.

    Ranking is range-partitioned, so a language that dominates the corpus is spread across tasks.
    """
    sort_keys = ["lang", F.desc("score"), F.desc("a"), "phrase"]
    numbered = with_row_number(store(collocations).frame, sort_keys, "at")
    language_offsets = build_lookup(
        numbered.groupBy("lang").agg(F.min("at").alias("first")), "lang"
    )
    ranked = language_offsets.join(numbered).withColumn(
        "rank", F.expr("at - first + 1")
    )
    return ranked.filter(F.col("rank") <= per_language).select(
        "lang", "rank", *collocations.drop("lang").columns
    )


def dice_score(joint: str, left: str, right: str) -> Column:
    """Compute ``2 * joint / (left + right)`` in integer millionths, exact for any 64-bit counts."""
    return F.call_function(
        "div", _to_decimal(joint) * 2_000_000, _to_decimal(left) + _to_decimal(right)
    )


def _to_decimal(count: str) -> Column:
    return F.col(count).cast("decimal(20, 0)")


def _drop_subsumed_phrases(
    candidates: DataFrame, subsumption_percent: int
) -> DataFrame:
    subphrases = (
        candidates.filter("n_words > 2")
        .withColumn("end", F.expr("explode(sequence(2, n_words))"))
        .withColumn("width", F.expr("explode(sequence(2, least(end, n_words - 1)))"))
        .withColumn(
            "phrase",
            F.expr("substring_index(substring_index(phrase, ' ', end), ' ', -width)"),
        )
    )
    superphrase_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    not_subsumed = F.isnull("longer") | (
        _to_decimal("longer") * 100 < _to_decimal("a") * subsumption_percent
    )
    return (
        candidates.join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _select_weakest_split(candidates: DataFrame, phrase_counts: DataFrame) -> DataFrame:
    frequency_lookup = build_lookup(
        phrase_counts.select("lang", "phrase", "frequency"), "lang", "phrase"
    )
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) AS head",
        "substring_index(phrase, ' ', cut - n_words) AS tail",
    )
    for part_column, count_column in (("head", "l"), ("tail", "r")):
        splits = frequency_lookup.join(splits, "lang", part_column).withColumnRenamed(
            "frequency", count_column
        )
    weakest_split = F.min(
        F.struct(dice_score("a", "l", "r").alias("score"), "cut", "l", "r")
    )
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split.alias("at"))
        .select("*", "at.*")
        .drop("at")
    )
