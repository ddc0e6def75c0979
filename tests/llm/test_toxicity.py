"""Tests for the positive-unlabelled toxicity classifier, including accuracy on held-out texts."""

import math
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from placeweave.llm.queries import (
    held_out,
    read,
    fit_toxicity_on_train_split,
    toxicity_scores,
)
from placeweave.llm.toxicity import (
    ToxicityModel,
    fit_from_labels,
    fit_toxicity,
    compute_risk_gradient,
)
from tests.helpers import assert_rows, frame, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_table_rows,
    tables,
)

# Synthetic insults are built from one of these stems and a random suffix.
TOXIC_STEMS = ("grobnak", "vexmurl", "skarnit")
NEUTRAL_WORDS = random_text(0, 400).split()


def make_message(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    insults = [
        rng.choice(TOXIC_STEMS) + random_text(seed + n, 1) for n in range(3 * is_toxic)
    ]
    return " ".join(rng.choices(NEUTRAL_WORDS, k=40) + insults)


def test_query_meets_precision_and_recall_targets_on_held_out_documents(spark):
    labels = dict(read_table_rows("sf0.1", "labels", "doc_id", "toxic"))
    scored_rows = rows(toxicity_scores(spark, tables("sf0.1")))
    assert len(scored_rows) == len(read_table_rows("sf0.1", "documents", "doc_id"))
    for doc_id, is_held_out, score, predicted in scored_rows:
        assert is_held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    y_true, y_pred = np.array(
        [
            (labels[n], p)
            for n, is_held_out, _, p in scored_rows
            if is_held_out and n in labels
        ]
    ).T
    assert y_true @ y_pred >= 0.9 * max(y_true.sum(), y_pred.sum())


def test_detects_unlabelled_positives_without_negative_labels(spark):
    positives_df = documents(spark, [(n, make_message(n, True)) for n in range(60)])
    unlabelled_df = documents(
        spark, [(n, make_message(n, n % 4 == 0)) for n in range(1000, 1600)]
    )
    model = fit_toxicity(positives_df, unlabelled_df, prior=0.25, max_unlabelled=400)
    assert rows(model.drop_toxic(unlabelled_df).select("doc_id")) == [
        (n,) for n in range(1000, 1600) if n % 4
    ]
    long_toxic_docs = [
        (
            n,
            f"{random_text(2, 137 * n)} {make_message(n, True)} {random_text(3, 20_000)}",
        )
        for n in range(9)
    ]
    edge_cases_df = documents(spark, [*EDGE_CASE_DOCUMENTS, *long_toxic_docs])
    assert rows(model.drop_toxic(edge_cases_df)) == rows(
        documents(spark, EDGE_CASE_DOCUMENTS)
    )


def test_scores_match_sliding_window_reference(spark):
    def reference_score(text: str) -> float:
        words = text.casefold().split()
        windows = [
            words[start : start + 400]
            for start in range(0, len(words) - 200, 200)
            if len(words) > 400
        ]
        margins = []
        for passage, size in [
            (words, len(words)),
            *((window, 400) for window in windows),
        ]:
            tokens = re.findall(r"\w+", " ".join(passage))
            patterns = [re.compile(term.replace("*", ".*")) for term in model.terms]
            counts = np.array(
                [len(list(filter(pattern.fullmatch, tokens))) for pattern in patterns]
            )
            margins.append(3 * counts / (counts + 1 + size / 200) @ model.weights)
        return 1 / (1 + math.exp(-max(margins) - model.bias))

    long_word = "x" * 50
    model = ToxicityModel(
        ("grob*", "grobnak", "ab", long_word), (0.5, 1.0, 0.25, 2.0), -3.0
    )
    rng = random.Random(0)
    rare_words = ["Grobnak!", "grobs", "gro", "ab-ab", "abc", long_word, "x" * 51]
    sizes = [0, 1, 30, 399, 400, 401, 600, 601, 2500, 300_000]
    texts = [
        " ".join(rng.choices([*rare_words, *NEUTRAL_WORDS], k=size)) for size in sizes
    ]
    scored_df = documents(spark, list(enumerate(texts))).select("doc_id", model.score())
    assert_rows(scored_df, enumerate(map(reference_score, texts)))


def test_negative_risk_triggers_gradient_ascent():
    positive = np.array([0.5, 0.0])
    unlabelled = np.array([0.0, 1.0])
    assert compute_risk_gradient(
        np.array([0.9, 0.6]), positive, unlabelled
    ).tolist() == [-1.0, 1.0]
    assert compute_risk_gradient(
        np.array([0.9, 0.1]), positive, unlabelled
    ).tolist() == [0.5, -1.0]


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df, labels_df = (
        read(spark, tables("sf0.001"), name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.abs(held_out().cast("int") - F.col("toxic"))
    )
    assert fit_toxicity_on_train_split(
        docs_df, flipped_labels_df
    ) == fit_toxicity_on_train_split(docs_df, labels_df)


def test_edge_case_labels_and_empty_training_data(spark, as_if_huge):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    schema = "doc_id long, toxic int"
    edge_case_labels = [
        (None, 1),
        (100, 1),
        (101, None),
        (105, 1),
        (105, 0),
        (103, 0),
        (999, 1),
    ]
    scores = rows(
        docs_df.select(
            fit_from_labels(docs_df, frame(spark, schema, edge_case_labels)).score()
        )
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for (score,) in scores
    )
    for train_df, labels in ((docs_df, []), (documents(spark, []), edge_case_labels)):
        model = fit_from_labels(train_df, frame(spark, schema, labels))
        assert set(rows(docs_df.select(model.score()))) == {(0.0,)}
