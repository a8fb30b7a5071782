import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketframe.llm.network import fit_temperature, fit_network
from marketframe.llm.quality import fit_quality_model, filter_high_quality_documents
from marketframe.llm.queries import quality_scores, read_table
from marketframe.llm.random_indexing import CONTEXT_ROWS, DIMENSIONS, add_contexts
from marketframe.llm.tallies import aggregate_counts
from tests.llm.corpus import EDGE_CASE_ROWS, documents, has_extra_columns, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    targets = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:1500], targets[:1500])
    assert (
        np.mean((network.probabilities(points[1500:]) >= 0.5) == targets[1500:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=20_000)
    outcomes = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)


def test_context_vectors_sum_over_all_partitions(spark):
    texts = [generate_text(n % 30, n % 50) for n in range(200)]
    size = CONTEXT_ROWS * DIMENSIONS
    expected = np.zeros(size, np.int64)
    for text in texts:
        add_contexts(expected, pa.array([text]))
    assert expected.any()
    assert (
        aggregate_counts(documents(spark, list(enumerate(texts))), size, add_contexts)
        == expected
    ).all()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row.doc_id: row.quality
        for row in read_table(spark, sample_dir, "labels").collect()
    }
    result = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in result if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9
        assert np.mean([abs(row.score - label) for row in held_out_rows]) < 0.15


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    # Use uppercase text with extra punctuation as synthetic spam.
    texts = [
        (
            generate_text(80, n)
            if n % 2
            else generate_text(80, n).upper().replace(" ", "!! ")
        )
        for n in range(90)
    ]
    docs = documents(
        spark, [*enumerate(texts), (91, generate_text(100_000, 0)), *EDGE_CASE_ROWS]
    )
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (3, None),
        (5, 7),
        (None, 0),
        (777, 0),
    ]
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=50
    )

    scores = dict(docs.select("doc_id", model.score(F.col("text"))).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[9001] == pytest.approx(scores[9002]) == pytest.approx(scores[9003])
    high_quality_rows = filter_high_quality_documents(
        docs.filter("doc_id < 100"), model
    ).collect()
    assert sorted(row.doc_id for row in high_quality_rows) == list(range(1, 92, 2))
    assert has_extra_columns(high_quality_rows)


def test_model_fit_on_empty_input_returns_neutral_score(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        documents(spark, [(1, "any text")])
        .select(model.score(F.col("text")))
        .first()[0]
        == 0.5
    )
    assert filter_high_quality_documents(documents(spark, []), model).collect() == []
