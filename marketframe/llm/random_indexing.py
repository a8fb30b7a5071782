"""Word vectors built with random indexing (Kanerva, Kristofersson and Holst, 2000).

A word's *index vector* is sparse, with entries of 1 or -1 at positions given by hashing the word
and its shape. Its *context vector* is the sum of its neighbours' index vectors over the corpus.
Words are hashed into shared context vectors, so the table has a fixed size and no word is out of
vocabulary.
"""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from marketframe.llm.batches import Words, as_bytes
from marketframe.llm.tallies import aggregate_counts

DIMENSIONS = 128
CONTEXT_ROWS = 1 << 15

# Widths of the pooled feature groups: mean index vector, mean context vector, summary statistics.
POOLED_PARTS = (DIMENSIONS, DIMENSIONS, 1, 1, 1)

# A word shape preserves punctuation and maps other characters to their character class.
_SHAPE_OF_BYTE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

_WORDS_PER_BATCH = 1 << 12


def build_context_vectors(docs: DataFrame) -> np.ndarray:
    """Build L2-normalized context vectors from all texts. Zero vectors stay zero."""
    sums = aggregate_counts(docs, CONTEXT_ROWS * DIMENSIONS, add_contexts).reshape(
        -1, DIMENSIONS
    )
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def add_contexts(table: np.ndarray, texts: pa.Array) -> None:
    """Add the index vectors of the previous and next words to each word's row, in place."""
    words = Words.split(texts)
    rows, dims, signs = _build_index_vectors(words.vocabulary)
    text_idx = words.owners()
    is_same_text = text_idx[:-1] == text_idx[1:]
    left = words.codes[:-1][is_same_text]
    right = words.codes[1:][is_same_text]
    for word, neighbour in ((left, right), (right, left)):
        row_starts = rows.take(word) * DIMENSIONS
        for dim, sign in zip(dims, signs, strict=True):
            flat_idx = row_starts + dim.take(neighbour)
            np.add.at(table, flat_idx, sign.take(neighbour).astype(table.dtype))


def pool_text_features(texts: pa.Array, contexts: np.ndarray) -> np.ndarray:
    """Return one feature row per text in `POOLED_PARTS` layout, all zeros if it has no words.

    The summary statistics are the log word count and two measures of repetition: the norm of the
    mean index vector and the fraction of words equal to the previous word.
    """
    words = Words.split(texts)
    rows, dims, signs = _build_index_vectors(words.vocabulary)
    text_idx = words.owners()
    row_starts = text_idx * DIMENSIONS
    num_cells = len(texts) * DIMENSIONS
    index_sums = sum(
        np.bincount(
            row_starts + dim.take(words.codes), sign.take(words.codes), num_cells
        )
        for dim, sign in zip(dims, signs, strict=True)
    ).reshape(-1, DIMENSIONS)

    context_rows = rows.take(words.codes)
    context_sums = np.zeros(index_sums.shape)
    for total, (start, end) in zip(
        context_sums, pairwise(words.bounds.tolist()), strict=True
    ):
        for i in range(start, end, _WORDS_PER_BATCH):
            vectors = contexts.take(
                context_rows[i : min(i + _WORDS_PER_BATCH, end)], axis=0
            )
            total += np.ones(len(vectors), np.float32) @ vectors

    word_counts = np.diff(words.bounds)[:, None]
    means = np.hstack([index_sums, context_sums]) / np.maximum(word_counts, 1)
    index_norms = np.linalg.norm(means[:, :DIMENSIONS], axis=1, keepdims=True)
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (text_idx[1:] == text_idx[:-1])
    repeat_rates = np.bincount(text_idx[1:][is_repeat], minlength=len(texts))[
        :, None
    ] / np.maximum(word_counts, 1)
    return np.hstack([means, np.log1p(word_counts), index_norms, repeat_rates])


def _build_index_vectors(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's context row and the dimensions and signs of its four index entries."""
    shapes = _encode_word_shapes(vocabulary).dictionary_encode()
    word_hashes, shape_hashes = (
        np.fromiter(map(xxh3_64_intdigest, as_bytes(keys)), "<u8")
        .view("<u2")
        .reshape(-1, 4)
        .T
        for keys in (vocabulary, shapes.dictionary.cast(pa.string()))
    )
    hashes = np.vstack(
        [word_hashes[:2], shape_hashes[:2, shapes.indices.to_numpy()]]
    ).astype(np.int16, order="C")
    signs = np.where(hashes < 0, np.int8(-1), np.int8(1))
    return (
        word_hashes[2].astype(np.int32) % CONTEXT_ROWS,
        (hashes % DIMENSIONS).astype(np.uint8),
        signs,
    )


def _encode_word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Pack the character classes of each word's first byte and up to three last into an integer."""
    char_classes = np.frombuffer(
        b"".join(as_bytes(vocabulary)).translate(_SHAPE_OF_BYTE), np.uint8
    )
    lengths = pc.binary_length(vocabulary).to_numpy()
    ends = np.cumsum(lengths)
    shapes = char_classes[ends - lengths].astype(np.int64)
    for offset in (1, 2, 3):
        shapes = shapes << 8 | np.where(
            lengths > offset, char_classes[np.maximum(ends - offset, 0)], 0
        )
    return pa.array(shapes)
