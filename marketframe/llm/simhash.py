"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and Golay-code fuzzy keys."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketframe.llm import golay
from marketframe.llm.batches import as_bytes, map_texts
from marketframe.llm.classes import aggregate_nodes, cluster_linked_nodes
from marketframe.llm.documents import (
    wrap_in_struct,
    doc_id,
    unwrap_struct,
    text_or_empty,
)
from marketframe.llm.steps import join_with_salting, write_step
from marketframe.operators.skew import repartition_for_parallelism

SEED = 42


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit fingerprint of the bits set in over half of the XXH64 shingle hashes.

    Shingles are ASCII-lowercased word n-grams joined by a space, and duplicates are counted. A text
    shorter than `shingle_words` forms a single shingle. A text with no words hashes to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    return map_texts(text, fingerprint_batch, "long")


def find_simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, hexadecimal `fingerprint` and `component_id`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and each connected
    component is identified by its smallest id. The result is exact. Duplicate rows are preserved,
    and all empty texts are linked. Rows with null ids are linked like any other; `component_id` is
    null only if every id in the component is null.
    """
    hex_fingerprint = F.lower(F.lpad(F.hex("node"), 16, "0"))
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id",
        hex_fingerprint.alias("fingerprint"),
        F.col("class_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all of its columns, per component from `find_simhash_components`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content,
    never by input order.
    """
    representative = F.min_by(
        "identity", F.struct(F.isnull("doc_id"), "doc_id", "identity")
    )
    components = _assign_components(docs, shingle_words, max_distance)
    representatives = write_step(
        components.groupBy("root").agg(representative.alias("identity"))
    )

    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    dedup_window = Window.partitionBy("identity").orderBy(tiebreaker)
    ranked = wrap_in_struct(docs, _document_identity()).withColumn(
        "repeat", F.row_number().over(dedup_window)
    )
    return unwrap_struct(
        ranked.filter("repeat = 1").join(representatives, "identity", "left_semi")
    )


def _document_identity() -> Column:
    return F.concat_ws(":", doc_id(), F.xxhash64(text_or_empty())).alias("identity")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"The keys find distances of 0 to {golay.MAX_DISTANCE} bits.")

    def is_near_duplicate(left: Column, right: Column) -> Column:
        return F.bit_count(left["node"].bitwiseXOR(right["node"])) <= max_distance

    fingerprint = simhash(text_or_empty(), shingle_words).alias("node")
    fingerprints = write_step(docs.select(doc_id(), _document_identity(), fingerprint))
    nodes = write_step(aggregate_nodes(fingerprints))
    repartitioned = repartition_for_parallelism(nodes.select("node"))
    postings = repartitioned.mapInArrow(
        _generate_postings, "bucket long, member struct<node: long>"
    )
    return join_with_salting(
        fingerprints,
        cluster_linked_nodes(nodes, postings, is_near_duplicate),
        "node",
        "doc_id",
    )


def _generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fingerprints, keys in golay.generate_fuzzy_keys(batch["node"].to_numpy()):
            members = pa.StructArray.from_arrays([pa.array(fingerprints)], ["node"])
            yield pa.record_batch({"bucket": keys, "member": members})


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )
