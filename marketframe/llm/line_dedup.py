"""Deduplication of line blocks that appear in an earlier document, using pairwise alignment.

Matching shuffles line hashes rather than text. Texts are reread at the end to apply the deletions.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import numpy_lists
from marketframe.llm.documents import (
    DOCUMENT_KEY,
    wrap_in_struct,
    doc_id,
    select_keyed_texts,
    unwrap_struct,
    variant,
)
from marketframe.llm.patience import find_matching_blocks
from marketframe.llm.steps import (
    hint_shuffle_hash,
    join_with_salting,
    workspace,
    write_step,
)
from marketframe.operators.skew import salted_join

_SOURCE_KEY = ["source_id", "source_variant"]


@dataclass(frozen=True)
class LineDedupConfig:
    """Configuration for removing blocks of lines shared by two documents.

    A document is aligned with the earliest document containing each of its lines, however many
    others contain that line. A matching block is removed if it has at least `min_block_chars`
    characters.
    """

    min_block_chars: int = 30


def drop_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return every row with its `text` deduplicated and the zero-based `removed_lines` indices.

    Documents are ordered by id, and the earliest one containing a line always keeps it. Lines are
    split on line feeds and trimmed for comparison. Alignment preserves line order, so if two blocks
    are swapped, one of them is kept.

    An exact duplicate becomes the empty string, and null text stays null. Rows with a null id are
    excluded from matching and returned unchanged. Rows with the same id are not deduplicated
    against each other.
    """
    with workspace(docs.sparkSession) as write_result:
        hashed_docs = write_step(_hash_document_lines(docs))
        pairs = write_step(_find_overlapping_pairs(hashed_docs))
        sources = hashed_docs.select(*DOCUMENT_KEY, "hashes").toDF(
            *_SOURCE_KEY, "source_hashes"
        )
        paired = salted_join(pairs, hint_shuffle_hash(sources), _SOURCE_KEY, "doc_id")
        paired = paired.join(hint_shuffle_hash(hashed_docs), DOCUMENT_KEY)
        duplicates = paired.select(
            *DOCUMENT_KEY, F.explode(_aligned_line_numbers(config)).alias("line")
        )
        removed_indices = F.sort_array(F.collect_set("line")).alias("removed")
        deletions = write_result(duplicates.groupBy(*DOCUMENT_KEY).agg(removed_indices))

    joined = wrap_in_struct(docs, doc_id(), variant()).join(
        hint_shuffle_hash(deletions), DOCUMENT_KEY, "left"
    )
    has_deletions = F.col("removed").isNotNull()
    joined = joined.withColumn(
        "lines", F.when(has_deletions, F.split("row.text", "\n"))
    )
    retained_indices = F.array_except(F.transform("lines", lambda _, i: i), "removed")
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    return unwrap_struct(
        joined,
        text=F.when(has_deletions, deduped_text).otherwise(F.col("row.text")),
        removed_lines=F.coalesce("removed", F.array().cast("array<int>")),
    )


def _hash_document_lines(docs: DataFrame) -> DataFrame:
    """Return the `hashes` and lengths (`widths`) of each distinct document's trimmed lines."""
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    doc_lines = select_keyed_texts(docs).select(*DOCUMENT_KEY, lines.alias("lines"))
    return doc_lines.select(
        *DOCUMENT_KEY,
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", lambda line: F.length(line)).alias("widths"),
    ).dropDuplicates(DOCUMENT_KEY)


def _find_overlapping_pairs(hashed_docs: DataFrame) -> DataFrame:
    """Pair each document with the earliest source of each of its lines, at most once per line."""
    lines = F.array_distinct(F.arrays_zip("hashes", "widths")).alias("lines")
    doc_lines = (
        hashed_docs.select(*DOCUMENT_KEY, lines)
        .select(*DOCUMENT_KEY, F.inline("lines").alias("line", "width"))
        .filter("width > 0")
    )
    line_stats = doc_lines.groupBy("line").agg(
        F.count("*").alias("count"), F.min(F.struct(*DOCUMENT_KEY)).alias("source")
    )
    shared_lines = join_with_salting(
        doc_lines, write_step(line_stats.filter("count > 1")), "line", "doc_id"
    )
    pairs = shared_lines.filter("source.doc_id < doc_id").select(
        *DOCUMENT_KEY, "source.*"
    )
    return pairs.toDF(*DOCUMENT_KEY, *_SOURCE_KEY).distinct()


def _aligned_line_numbers(config: LineDedupConfig) -> Column:
    """Return the line indices of blocks that match the source and meet `min_block_chars`."""

    def align_batch(
        hashes: pa.Array, widths: pa.Array, source_hashes: pa.Array
    ) -> pa.Array:
        results = []
        pairs = zip(*map(numpy_lists, (hashes, widths, source_hashes)), strict=True)
        for target, lengths, source in pairs:
            blocks = find_matching_blocks(target.tolist(), source.tolist())
            large_blocks = (
                b
                for b in blocks
                if lengths[b.start : b.stop].sum() >= config.min_block_chars
            )
            results.append([line for block in large_blocks for line in block])
        return pa.array(results, pa.list_(pa.int32()))

    return F.arrow_udf(align_batch, "array<int>")("hashes", "widths", "source_hashes")
