from pyspark.sql import functions as F

import corpus_pipeline
from marketframe.llm.steps import write_step
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    has_extra_columns,
    generate_text,
)


def write_tables(spark, data_dir, rows, labels) -> None:
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.withColumn("passages", F.lit("extra")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = {n: generate_text(80, n) for n in range(30)}
    # Use uppercase text with extra punctuation as synthetic spam.
    spam = {n: generate_text(80, n).upper().replace(" ", "!! ") for n in range(30, 50)}
    line = generate_text(20, "line")
    long_text = generate_text(4000, "long")
    passage = generate_text(70, "passage")
    duplicates = {
        100: f"{generate_text(60, 100)}\n{line}",
        101: f"{line}\n{generate_text(60, 101)}",
        102: clean[0],
        103: long_text,
        104: replace_random_words(long_text, 1, 0),
        105: f"{generate_text(60, 105)} before {passage}",
        106: f"{passage} after {generate_text(60, 106)}",
    }
    labels = [(n, int(n in clean)) for n in range(45)]
    write_tables(
        spark, tmp_path, [*(clean | spam | duplicates).items(), *EDGE_CASE_ROWS], labels
    )

    docs, expected = (
        spark.read.parquet(f"{tmp_path}/documents.parquet"),
        clean | spam | duplicates,
    )
    input_dtypes = docs.dtypes
    changes_by_stage = [
        dict.fromkeys(spam),
        {101: generate_text(60, 101), 102: None},
        {104: None},
        {106: f"after {generate_text(60, 106)}"},
    ]
    for (_, stage), changes in zip(
        corpus_pipeline.STAGES, changes_by_stage, strict=False
    ):
        docs = write_step(stage(spark, docs, str(tmp_path)))
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        rows = docs.filter("doc_id < 9000").collect()
        assert {row.doc_id: row.text for row in rows} == expected
        assert docs.dtypes == input_dtypes and has_extra_columns(rows)
        assert all(
            row.n_chars == len(row.text) and row.passages == "extra" for row in rows
        )

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).filter(
        "doc_id < 9000"
    )
    assert {chunk.doc_id for chunk in chunks.collect()} == expected.keys()


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
