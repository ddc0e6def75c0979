"""Tests for document filters whose matches exceed the broadcast limit while their Bloom filter fits."""

import pytest

from placeweave.llm.decontamination import drop_contaminated
from placeweave.llm.simhash import drop_near_duplicates
from placeweave.llm.substrings import remove_repeated_passages
from placeweave.workspace import BROADCAST_BYTES, settings
from tests.helpers import assert_rows, frame, get_physical_plan
from tests.llm.corpora import documents, random_text

ORIGINALS = [
    *((n, random_text(n, 60)) for n in range(60)),
    (None, random_text(99, 60)),
    (99, None),
]
DUPLICATES = [(100 + n, text) for n, text in ORIGINALS[:30]]


@pytest.fixture
def docs(spark):
    with settings(spark, {BROADCAST_BYTES: 2000}):
        yield documents(spark, ORIGINALS + DUPLICATES)


def test_drops_near_duplicates(docs):
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and "_bits" in get_physical_plan(
        deduplicated_df
    )
    assert_rows(deduplicated_df.select("doc_id", "text"), ORIGINALS)


def test_drops_contaminated_documents(spark, docs):
    decontaminated_df = drop_contaminated(
        docs, frame(spark, "item_id long, text string", DUPLICATES)
    )
    assert decontaminated_df.columns == docs.columns and "_bits" in get_physical_plan(
        decontaminated_df
    )
    assert_rows(decontaminated_df.select("doc_id", "text"), ORIGINALS[30:])


def test_removes_repeated_passages(docs):
    modified_df = remove_repeated_passages(docs).filter("n_removed > 0")
    assert_rows(
        modified_df.select("doc_id", "text"), [(doc_id, "") for doc_id, _ in DUPLICATES]
    )
