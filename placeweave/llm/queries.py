"""Predefined queries that run the operators with standard settings on a directory of tables.

The Parquet tables are ``documents (doc_id, text, lang, source)``, ``labels (doc_id, toxic)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.llm.collocations import top_collocations, mine_collocations
from placeweave.llm.decontamination import flag_contamination
from placeweave.llm.embedding_duplicates import embedding_groups
from placeweave.llm.fuzzy_lines import drop_similar_lines
from placeweave.llm.main_text import extract_main_text
from placeweave.llm.mixing import SourceMix
from placeweave.llm.neighbour_graph import build_graph
from placeweave.llm.neighbour_search import search
from placeweave.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from placeweave.llm.simhash import simhash_groups
from placeweave.llm.substrings import remove_repeated_passages
from placeweave.llm.tokenization import Vocabulary
from placeweave.llm.toxicity import ToxicityModel, fit_from_labels
from placeweave.llm.training_order import read_training_order, write_training_order
from placeweave.workspace import new_scratch_path

TOXICITY_THRESHOLD = 0.3


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% evaluation split. Null ids return false."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity_on_train_split(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, excluding both the labels and the texts of held-out documents."""
    return fit_from_labels(docs.filter(~held_out()), labels.filter(~held_out()))


def standard_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with source weights 3:1:2, a 1.5x corpus budget and at most two epochs per source."""
    return SourceMix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def write_and_index_shards(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write training shards, by default to the shared scratch directory, and return their index.

    Each slot's ``ids_sha256`` checksum is computed by reading its record back from the shard.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "training-order")
    index = write_training_order(docs, output_dir, Vocabulary.read())
    checksums = read_training_order(spark, output_dir).selectExpr(
        "slot", "sha2(ids, 256) AS ids_sha256"
    )
    return index.join(checksums, "slot", "left").withColumn("folder", F.lit(output_dir))


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and hashes of its runs and collapsed text."""
    collapsed = collapse_periodic_runs(docs, min_length=24, min_repeats=3)
    run_lines_sql = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    return collapsed.withColumn("top", most_repeated_run()).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "top.*",
        "1000 * top.length div top.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = read(spark, tables_dir, "documents")
    model = fit_toxicity_on_train_split(docs, read(spark, tables_dir, "labels"))
    scored = docs.select(
        "doc_id", *alias_columns(held_out=held_out(), score=model.score())
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as 2,048-token sequences in training order and return one row per slot."""
    return write_and_index_shards(read(spark, tables_dir, "documents")).drop("folder")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main ``text``, removing menus, adverts, comments and site boilerplate."""
    return extract_main_text(read(spark, tables_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's SimHash from three-word shingles and cluster at Hamming distance <= 2."""
    return simhash_groups(
        read(spark, tables_dir, "documents"), shingle_words=3, max_distance=2
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's target."""
    return standard_mix(read(spark, tables_dir, "documents")).report()


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and output text hashes."""
    deduplicated = remove_repeated_passages(
        read(spark, tables_dir, "documents"), window=50
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with a few word substitutions."""
    return flag_contamination(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours, excluding self, for each id divisible by 20."""
    vectors = read(spark, tables_dir, "embeddings")
    return search(build_graph(vectors), vectors.filter("vec_id % 20 = 0"), k=20).frame


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return drop_similar_lines(read(spark, tables_dir, "documents"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster vectors at cosine similarity >= 0.95; return link counts, components and keep flags."""
    return embedding_groups(read(spark, tables_dir, "embeddings"), threshold=0.95)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two to four words per language."""
    collocations = mine_collocations(
        read(spark, tables_dir, "documents"), max_words=4, min_count=30
    )
    return top_collocations(collocations, per_language=2000)
