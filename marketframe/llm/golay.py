"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12, 7) Golay code.

Each 23-bit segment is decoded to all codewords within Hamming distance 4, of which there are one
or six. Two segments within Hamming distance 2 always share at least one of these codewords.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_SEGMENT_BITS = 23
_CHECK_BITS = 11
_GENERATOR_POLYNOMIAL = 0b110001110101
_NO_CODEWORD = -1

# A fingerprint is split into segments A and B and the remaining bits C, which form two halves.
_MASK_A = (1 << _SEGMENT_BITS) - 1
_MASK_B = _MASK_A << _SEGMENT_BITS
_MASK_C_LOW = 0x1FF << 2 * _SEGMENT_BITS
_MASK_C = ~(_MASK_A | _MASK_B)

# Each hash table has an exact-match mask and segments to decode. For any three bit errors across
# A, B and C, some table has none in its exact-match bits and at most two per decoded segment.
_TABLES = [
    (_MASK_B | _MASK_C, []),  # all three in A
    (_MASK_A | _MASK_C, []),  # all three in B
    (_MASK_B, [_MASK_A]),  # two or three in C, the rest in A
    (_MASK_A, [_MASK_B]),  # two or three in C, the rest in B
    (_MASK_C_LOW, [_MASK_A, _MASK_B]),  # at most one in C, in its high half
    (_MASK_C & ~_MASK_C_LOW, [_MASK_A, _MASK_B]),  # at most one in C, in its low half
]


def generate_fuzzy_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (fingerprints, keys) for each hash table, about 69 keys per fingerprint in total.

    Fingerprints within `MAX_DISTANCE` bits share a key. Every key has at least 33 bits, so two
    random fingerprints collide with a probability of about one in ten million.
    """
    codewords_by_mask = {
        _MASK_A: find_nearby_codewords(fingerprints & _MASK_A),
        _MASK_B: find_nearby_codewords((fingerprints & _MASK_B) >> _SEGMENT_BITS),
    }
    salts = np.random.default_rng(0).integers(2**63, size=len(_TABLES))
    for salt, (exact_mask, segment_masks) in zip(salts, _TABLES, strict=True):
        indices = np.arange(len(fingerprints))
        keys = fingerprints & exact_mask
        for segment_mask in segment_masks:
            codewords = codewords_by_mask[segment_mask][indices]
            rows, columns = np.nonzero(codewords != _NO_CODEWORD)
            lowest_bit = segment_mask & -segment_mask
            indices = indices[rows]
            keys = keys[rows] | codewords[rows, columns] * lowest_bit
        yield fingerprints[indices], keys ^ salt


def find_nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per segment, padded with -1 if there is only one."""
    errors = _build_syndrome_table()[_compute_syndromes(segments)]
    return np.where(
        errors == _NO_CODEWORD,
        _NO_CODEWORD,
        (segments[:, None] ^ errors) >> _CHECK_BITS,
    )


def _compute_syndromes(segments: np.ndarray) -> np.ndarray:
    """Return each segment modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(_CHECK_BITS, _SEGMENT_BITS)):
        segments = segments ^ (segments >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return segments


@cache
def _build_syndrome_table() -> np.ndarray:
    bits = [1 << bit for bit in range(_SEGMENT_BITS)]
    errors = np.array(
        [sum(subset) for weight in range(5) for subset in combinations(bits, weight)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    table = np.full((1 << _CHECK_BITS, 6), _NO_CODEWORD)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table
