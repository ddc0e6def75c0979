"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from placeweave.llm.support import store
from placeweave.llm.training_order import read_training_order
from placeweave.sources.folders import is_write_complete
from placeweave.workspace import scratch_tables
from tests.helpers import frame, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.llm.test_toxicity import make_message

BENCHMARK_TEXT = random_text(9, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(n, int(n % 5 == 0)) for n in range(1000, 1200)]
    frame(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = frame(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    corpus = [
        (n, make_message(n, n % 5 == 0), f"source{n % 3}") for n in range(1000, 1400)
    ]
    injected_docs = [
        (2000, make_message(1001, False).replace(" ", "\n")),
        (2001, f"{random_text(8, 99)} {BENCHMARK_TEXT}"),
    ]
    docs_df = documents(spark, [*corpus, *injected_docs, *EDGE_CASE_DOCUMENTS])
    id_counts = [Counter(row[0] for row in rows(docs_df))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = store(stage(spark, docs_df, folder)).frame
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        id_counts.append(Counter(row[0] for row in rows(docs_df)))
    assert id_counts[0] - id_counts[1] == Counter(range(1000, 1400, 5))
    assert id_counts[1] - id_counts[2] == Counter([2000, 101, 102, 105, None, None])
    assert id_counts[2] - id_counts[3] == Counter([2001])
    assert all(
        id_counts[4][doc_id] <= 2 * id_counts[3][doc_id] for doc_id in id_counts[4]
    )
    assert id_counts[4].total() > id_counts[3].total()
    index_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert {
        doc_id for (ids,) in rows(index_df.select("doc_ids")) for doc_id in ids
    } == set(id_counts[4])


def test_run_retains_input_and_only_last_scratch_table(spark, folder):
    corpus = [
        (n, make_message(n, n % 5 == 0), f"source{n % 3}") for n in range(1000, 1200)
    ]
    documents(spark, corpus).write.parquet(f"{folder}/documents.parquet")
    with scratch_tables() as written_tables:
        index_df = corpus_pipeline.run(spark, folder)
    *earlier_exist, last_exists = (
        is_write_complete(spark, table.scratch.path) for table in written_tables
    )
    assert last_exists and len(earlier_exist) >= 4 and not any(earlier_exist)
    ((shard_dir,),) = rows(index_df.select("folder").distinct())
    assert read_training_order(spark, shard_dir).count() == index_df.count() > 0
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == len(corpus)


def test_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder)) == []
