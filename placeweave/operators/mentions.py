"""Dictionary-based entity extraction from pages.

Text is tokenized and matched map-side. Only the matches are shuffled, and grouping them by
``doc_key`` also deduplicates pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions import warc
from placeweave.functions.columns import check_choice, alias_columns, prevent_pushdown
from placeweave.functions.text import tokens, word_pattern, words
from placeweave.operators.dictionary import NO_MENTION, Dictionary
from placeweave.operators.joins import Lookup

# Pages are searched in chunks of this many characters when mention positions are needed.
_CHUNK_SIZE = 384


def tokenize(
    pages: DataFrame,
    scope: str = "record",
    min_length: int = 1,
    keep_empty: Column | bool = False,
) -> DataFrame:
    """Explode ``content`` into one row per ``token``, numbered by ``position``.

    The scope ``"record"`` includes the headers, so a name in the URL counts; ``"body"`` excludes
    them. Words shorter than ``min_length`` are dropped before numbering. Records for which
    ``keep_empty`` is true get an extra row: an empty sentinel token that every dictionary accepts.
    """
    check_choice("scope", scope, "record", "body")
    text = F.col("content") if scope == "record" else warc.extract_body("content")
    page_words = words(F.coalesce(text, F.lit("")), min_length)
    if keep_empty is not False:
        page_words = F.when(
            F.lit(keep_empty), F.array_append(page_words, NO_MENTION)
        ).otherwise(page_words)
    other_columns = [name for name in pages.columns if name != "content"]
    exploded = pages.select(
        *other_columns, F.posexplode(page_words).alias("position", "token")
    )
    return exploded.withColumn("token", lowercase_word("token"))


def lowercase_word(word: Column | str) -> Column:
    """Lowercase a word. The result is non-nullable so that a join on it evaluates it only once."""
    return F.lower(F.coalesce(word, F.lit("")))


def match_entities(tokenized: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Filter to tokens in the dictionary and rename ``token`` to ``entity``; duplicates are kept."""
    return dictionary.keep(tokenized.withColumnRenamed("token", "entity"))


def collect_entity_sets(
    mentions: DataFrame, by: Sequence[str] = ("doc_key",), **extra_aggs: Column
) -> DataFrame:
    """Collect each page's distinct ``entities`` in ascending order, along with any ``extra_aggs``."""
    entities = F.sort_array(F.collect_set(F.nullif("entity", F.lit(NO_MENTION))))
    return mentions.groupBy(*by).agg(*alias_columns(entities=entities, **extra_aggs))


def extract_page_entities(
    pages: DataFrame,
    dictionary: Dictionary,
    by: Sequence[str] = ("doc_key",),
    scope: str = "record",
    keep_empty: Column | bool = False,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the entity set of each page that has a mention or satisfies ``keep_empty``."""
    tokenized = tokenize(pages, scope, dictionary.shortest, keep_empty)
    return collect_entity_sets(match_entities(tokenized, dictionary), by, **extra_aggs)


def record_count() -> Column:
    """Count the records per page; for use in ``extra_aggs`` with ``keep_empty=True``."""
    return F.count_if(F.col("entity") == NO_MENTION)


def tokenize_by_section(pages: DataFrame, min_length: int = 1) -> DataFrame:
    """Return one row per word: ``doc_key``, ``in_body``, ``written`` (raw), ``entity`` (lowercase)."""
    sections = F.array(warc.header("content"), warc.extract_body("content"))
    return (
        pages.select("doc_key", F.posexplode(sections).alias("part", "text"))
        .select(
            "doc_key",
            (F.col("part") == 1).alias("in_body"),
            F.explode(words("text", min_length)).alias("written"),
        )
        .withColumn("entity", lowercase_word("written"))
    )


def build_mention_index(
    pages: DataFrame, dictionary: Dictionary, radius: int = 30
) -> DataFrame:
    """Return every mention with its character position and ``radius`` characters on either side.

    Indexing into UTF-8 text takes linear time, which becomes quadratic on a long page with many
    mentions. Pages are therefore split into chunks, with enough overlap to cover names that span
    a chunk boundary.
    """
    left_overlap = radius + 1
    right_overlap = dictionary.longest + radius + 1
    chunk_size = max(_CHUNK_SIZE, right_overlap)
    chunk_array = F.regexp_extract_all("content", F.lit(f"(?s).{{1,{chunk_size}}}"), 0)
    chunks = pages.select("doc_key", "record_no", chunk_array.alias("cut")).select(
        "*", F.posexplode("cut").alias("index", "stretch")
    )

    def get_adjacent_chunk(offset: int) -> Column:
        return F.coalesce(F.get("cut", F.col("index") + offset), F.lit(""))

    left_context = F.right(get_adjacent_chunk(-1), F.lit(left_overlap))
    overlapping_chunks = chunks.select(
        "doc_key",
        "record_no",
        (F.col("index") * chunk_size).alias("passed"),
        F.length(left_context).alias("lead"),
        F.concat(
            left_context, "stretch", F.left(get_adjacent_chunk(1), F.lit(right_overlap))
        ).alias("text"),
    )
    matches = dictionary.keep(
        overlapping_chunks.select(
            "*",
            F.posexplode(words("text", dictionary.shortest)).alias("nth", "written"),
        ).withColumn("entity", lowercase_word("written"))
    )
    suffix = F.element_at(
        F.split("text", word_pattern(dictionary.shortest), F.col("nth") + 2), -1
    )
    end = F.col("end")
    start = end - F.length("written") + 1
    snippet_start = F.greatest(start - radius, F.lit(1))
    mentions = matches.withColumn(
        "end", prevent_pushdown(F.length("text") - F.length(suffix))
    ).select(
        "doc_key",
        "record_no",
        "passed",
        (start - F.col("lead")).alias("offset"),
        "entity",
        "written",
        F.substr("text", snippet_start, end + radius - snippet_start + 1).alias(
            "snippet"
        ),
    )
    return (
        mentions.filter(F.col("offset").between(1, chunk_size))
        .withColumn("char_pos", F.col("passed") + F.col("offset"))
        .groupBy("doc_key", "char_pos", "entity", "written", "snippet")
        .agg(F.min("record_no").alias("record_no"))
        .select("record_no", "char_pos", "entity", "written", "snippet")
    )


def extract_page_phrases(pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Like :func:`extract_page_entities`, but also matches multi-word names.

    Matching is leftmost-longest and non-overlapping, so "Port Alder" does not also count as a
    mention of "Alder".
    """
    gazetteer_names = gazetteer.select(
        F.array_join(tokens("city"), " ").alias("phrase")
    )
    phrases = Lookup(
        gazetteer_names.filter("phrase != ''").distinct(),
        "phrase",
        lengths=F.collect_set(F.size(F.split("phrase", " "))),
    )
    lengths = sorted(phrases.metrics["lengths"]) or [1]
    first_tokens = Dictionary(
        phrases.frame.select(F.substring_index("phrase", " ", 1).alias("entity"))
    )

    lookahead = F.slice("tokens", F.col("start") + 1, lengths[-1])
    phrase_starts = first_tokens.keep(
        pages.select("doc_key", tokens("content").alias("tokens"))
        .select("*", F.posexplode_outer("tokens").alias("start", "entity"))
        .select("doc_key", "start", "entity", lookahead.alias("ahead"))
    )
    candidates = (
        phrase_starts.withColumn("length", F.explode(F.lit(lengths)))
        .filter(F.col("length") <= F.size("ahead"))
        .withColumn("phrase", F.array_join(F.slice("ahead", 1, F.col("length")), " "))
    )
    matches = phrases.join(candidates.drop("ahead", "entity"), how="left_semi")
    sort_key = F.struct(
        "start", (-F.col("length")).alias("brevity"), "length", "phrase"
    )
    sorted_matches = matches.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(sort_key)).alias("matches")
    )
    return sorted_matches.select(
        "doc_key",
        prevent_pushdown(_select_leftmost_longest(F.col("matches"))).alias("entities"),
    )


def _select_leftmost_longest(matches: Column) -> Column:
    def make_state(next_start: Column, selected: Column) -> Column:
        return F.struct(next_start.alias("free_from"), selected.alias("taken"))

    def merge_match(acc: Column, match: Column) -> Column:
        selected = F.array_union(acc.taken, F.array(match.phrase))
        next_state = make_state(match.start + match.length, selected)
        return F.when(match.start >= acc.free_from, next_state).otherwise(acc)

    initial_state = make_state(F.lit(0), F.array().cast("array<string>"))
    return F.aggregate(
        matches, initial_state, merge_match, lambda acc: F.sort_array(acc.taken)
    )
