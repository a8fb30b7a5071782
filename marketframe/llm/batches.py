"""Utilities for processing Arrow text batches within a task, a few megabytes at a time."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Keep slices small, since per-word arrays are several times larger than the source text.
SLICE_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        offsets = word_lists.offsets.to_numpy()
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
        return cls.of(words.filter(is_word), offsets)

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size for the rest of the session, unless it is already configured.

    An executor and its Python worker each hold a few off-heap copies of the current batch.
    The setting must persist after an operator returns, because its last step is evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and NumPy would each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    sizes = sizes if isinstance(sizes, np.ndarray) else np.fromiter(sizes, np.int64)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def numpy_lists(lists: pa.Array) -> list[np.ndarray]:
    """Return each numeric list as a NumPy view of Arrow memory. Null lists become empty arrays."""
    values = lists.flatten().to_numpy()
    offsets = sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def get_text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about `slice_bytes` each. Texts are never split, so slices may be larger."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_points = (np.flatnonzero(np.diff(starts // slice_bytes)) + 1).tolist()
    return [
        slice(start, end) for start, end in pairwise([0, *split_points, len(texts)])
    ]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column."""
    for batch in batches:
        for chunk in get_text_slices(batch["text"], slice_bytes):
            yield batch[chunk]
        release_memory()


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF with one result per text. Nulls are passed as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[chunk]) for chunk in get_text_slices(texts, slice_bytes)]
        )
        release_memory()
        return results

    return F.arrow_udf(apply, return_type)(F.coalesce(text, F.lit("")))
