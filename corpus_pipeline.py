"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.documents import wrap_in_struct, unwrap_struct
from marketframe.llm.line_dedup import drop_repeated_lines
from marketframe.llm.packing import pack_documents
from marketframe.llm.quality import fit_quality_model, filter_high_quality_documents
from marketframe.llm.queries import (
    PACKING_VOCABULARY,
    read_table,
    resolve_vocabulary_path,
)
from marketframe.llm.simhash import drop_near_duplicates
from marketframe.llm.steps import workspace, write_step
from marketframe.llm.substring_dedup import drop_repeated_passages


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table."""
    return filter_high_quality_documents(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document and drop documents left blank as a result."""
    return _apply_cleaned_text(
        drop_repeated_lines(_select_operator_input(docs)), F.size("removed_lines") > 0
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages seen in an earlier document and drop documents left blank as a result."""
    return _apply_cleaned_text(
        drop_repeated_passages(_select_operator_input(docs)), F.col("removed_words") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences."""
    return pack_documents(docs, resolve_vocabulary_path(PACKING_VOCABULARY))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, writing and reading back each stage's output.

    Null and empty texts are scored normally; those that pass are treated as duplicates of each
    other. Duplicate rows are packed once. Rows with a null id go through filtering, but no lines
    or passages are removed from them.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark) as save_result:
        for _, stage in cleaning_stages:
            docs = write_step(stage(spark, docs, sf_dir))
        return save_result(last_stage(spark, docs, sf_dir))


def _select_operator_input(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting other columns to avoid collisions with operator output."""
    wrapped_docs = wrap_in_struct(docs, F.col("doc_id"), F.col("text"))
    return wrapped_docs.withColumn("row", F.col("row").withField("text", F.lit("")))


def _apply_cleaned_text(cleaned_docs: DataFrame, was_modified: Column) -> DataFrame:
    """Restore the input columns with updated text and length, dropping rows cleaning left blank."""
    updated_columns = {"text": F.col("text")}
    if "n_chars" in cleaned_docs.schema["row"].dataType.names:
        updated_columns["n_chars"] = F.when(was_modified, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
    return unwrap_struct(
        cleaned_docs.filter(~was_modified | F.col("text").rlike(r"\S")),
        **updated_columns
    )
