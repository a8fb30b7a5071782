"""Column expressions for document text and keys, and helpers for passing through other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# `variant` is a hash of the text that distinguishes different texts with the same id.
DOCUMENT_KEY = ["doc_id", "variant"]


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    """Return the column as a string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def variant() -> Column:
    return F.hash(text_or_empty()).alias("variant")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key and text, dropping null ids because they can't be ordered."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        doc_id(), variant(), text_or_empty()
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def wrap_in_struct(rows: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with temporary columns."""
    return rows.select(F.struct("*").alias("row"), *extra_columns)


def unwrap_struct(rows: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the `row` struct, adding or replacing the columns named in `updates`."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
