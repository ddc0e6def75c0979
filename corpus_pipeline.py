"""Pipeline that converts raw documents into token shards in training order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last return rows of
``docs`` with the input schema preserved. Every stage handles nulls, empty texts, duplicate rows
and empty tables; see the underlying operator's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession

from placeweave.llm.decontamination import drop_contaminated
from placeweave.llm.queries import (
    TOXICITY_THRESHOLD,
    read,
    write_and_index_shards,
    standard_mix,
    fit_toxicity_on_train_split,
)
from placeweave.llm.simhash import drop_near_duplicates
from placeweave.llm.support import store
from placeweave.workspace import scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``. Keep null and empty texts."""
    return fit_toxicity_on_train_split(docs, read(spark, sf_dir, "labels")).drop_toxic(
        docs, TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item. Keep null and empty texts."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target, repeating each row up to twice."""
    return standard_mix(docs).apply(docs)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards and return one row per slot. A null text yields only the end token."""
    return write_and_index_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage.

    Once a stage's output is written, its scratch tables and the previous output are released.
    """
    docs = read(spark, sf_dir, "documents")
    previous_tables = []
    for _, stage in STAGES:
        with scratch_tables() as temp_tables:
            result = stage(spark, docs, sf_dir)
        output_table = store(result)
        for table in previous_tables + temp_tables:
            table.release()
        docs = output_table.frame
        previous_tables = [output_table]
    return docs
