"""Predefined queries over the `documents`, `labels`, `pages` and `embeddings` tables."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.bpe import BytePairCodec
from marketframe.llm.documents import doc_id, in_fold, text_or_empty
from marketframe.llm.language_model import fit_language_model, score_documents
from marketframe.llm.line_dedup import drop_repeated_lines
from marketframe.llm.neighbours import find_nearest_neighbours
from marketframe.llm.packing import pack_documents
from marketframe.llm.quality import fit_quality_model
from marketframe.llm.simhash import find_simhash_components
from marketframe.llm.substring_dedup import drop_repeated_passages
from marketframe.llm.warc import read_archives, write_archives
from marketframe.scratch import scratch_path

PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in `tokenizer_dir`, falling back to the `TOKENIZER_DIR` env var."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read them back."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    records = read_archives(spark, archive_dir).records
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component (Hamming distance <= 3)."""
    return find_simhash_components(read_table(spark, data_dir, "documents"), 3, 3)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's location and checksum."""
    vocabulary_path = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    return pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary_path
    ).drop("ids")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out one of three label folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = model.score(text_or_empty()).alias("score")
    scored = docs.select(doc_id(), held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines it shares with an earlier document."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words with an exact or near match in an earlier document."""
    return drop_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    codec = BytePairCodec(
        spark, resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    tokenized = docs.select(doc_id(), codec.round_trip(text_or_empty()).alias("coded"))
    return tokenized.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scores = score_documents(docs, fit_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
