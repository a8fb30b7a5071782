"""Aggregate a fixed-size array of counts over a corpus of any size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import configure_arrow_batch_size, split_batches_by_bytes
from marketframe.llm.documents import text_or_empty

# Counts per stripe. The array is shuffled as compressed stripes, which are summed in parallel.
_STRIPE_SIZE = 1 << 16
_TASKS_PER_MERGE = 256

# A task flushes its 32-bit counts after this many bytes of text, well before they can overflow.
_BYTES_PER_TABLE = 1 << 28


def aggregate_counts(
    docs: DataFrame, size: int, update_counts: Callable[[np.ndarray, pa.Array], None]
) -> np.ndarray:
    """Sum `size` counters over all texts, incremented in place by `update_counts(counts, texts)`."""
    configure_arrow_batch_size(docs.sparkSession)
    num_stripes = -(-size // _STRIPE_SIZE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_stripes, _STRIPE_SIZE), np.int32)
        bytes_read = 0
        for batch in split_batches_by_bytes(batches):
            update_counts(counts.reshape(-1)[:size], batch["text"])
            bytes_read += batch.nbytes
            if bytes_read > _BYTES_PER_TABLE:
                yield from _serialize_nonzero_stripes(counts)
                counts[:], bytes_read = 0, 0
        yield from _serialize_nonzero_stripes(counts)

    schema = "stripe long, counts binary"
    partial_counts = docs.select(text_or_empty()).mapInArrow(count_partition, schema)
    merged = (
        partial_counts.withColumn(
            "team", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
        )
        .groupBy("stripe", "team")
        .applyInArrow(_sum_stripe, schema)
        .groupBy("stripe")
        .applyInArrow(_sum_stripe, schema)
    )
    totals = np.zeros((num_stripes, _STRIPE_SIZE), np.int64)
    for stripe, counts in merged.collect():
        totals[stripe] = _deserialize_stripe(counts)
    return totals.reshape(-1)[:size]


def _serialize_nonzero_stripes(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for stripe in np.flatnonzero(counts.any(axis=1)).tolist():
        yield _serialize_stripe(stripe, counts[stripe])


def _sum_stripe(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts = (
        _deserialize_stripe(counts)
        for batch in batches
        for counts in batch["counts"].to_pylist()
    )
    yield _serialize_stripe(key[0].as_py(), sum(partial_counts))


def _serialize_stripe(stripe: int, counts: np.ndarray) -> pa.RecordBatch:
    compressed = pa.compress(counts.astype("<i8").tobytes(), "zstd", asbytes=True)
    return pa.record_batch({"stripe": [stripe], "counts": [compressed]})


def _deserialize_stripe(counts: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(counts, 8 * _STRIPE_SIZE, "zstd"), "<i8")
