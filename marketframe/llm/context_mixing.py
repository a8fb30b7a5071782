"""Bit-level text prediction using logistic mixing of hashed contexts (Mahoney, 2005).

Each context hashes to a row of counts, which gives a prediction for every bit. A mixer sums the
predicted logits using weights selected by a gate, and an adaptive map refines the sum. Both are
updated online during scoring, using only bytes that have already been scored. The bit count is
therefore a true code length, and each text's score is independent of the others in its batch.

For performance, each row covers one nibble, repeated (context, byte) pairs share a single lookup,
scoring is vectorized across texts, and updates are applied after each block of bytes. All logits
are signed so that positive values favor the observed bit.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketframe.llm.batches import sizes_to_offsets

# Each predictor's context order in bytes (None means the current word) and its hash width in bits
# for the smallest table.
PREDICTORS = ((2, 15), (3, 17), (5, 18), (None, 18))

_PREDICTOR_ROW_OFFSETS = sizes_to_offsets(1 << bits for _, bits in PREDICTORS).tolist()
_NIBBLES = 16

# Table sizes are this value times a power of two. Each doubling adds one bit to every hash.
TABLE_SIZE = _PREDICTOR_ROW_OFFSETS[-1] * _NIBBLES

_HISTORY_BYTES = 7
_MAX_ORDER = max(order or 0 for order, _ in PREDICTORS)
_END_OF_TEXT = b"\n"
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
_HASH_MULTIPLIER_1 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_2 = np.uint64(0xC2B2AE3D27D4EB4F)

# A window packs the current byte (least significant) and the previous seven into an integer. These
# masks, indexed by the word context length in bits, clear the history that no predictor uses.
_CONTEXT_MASKS = np.array(
    [(256 << max(bits, 8 * _MAX_ORDER)) - 1 for bits in range(8 * _HISTORY_BYTES + 1)],
    np.uint64,
)
_PADDING = [int.from_bytes(suffix) for suffix in (_END_OF_TEXT + b" ", b"  ")]
_MEMO_BITS = 21

# Logits are quantized to int8 with this step size, from counts smoothed with this prior.
_LOGIT_STEP = np.float32(1 / 12)
_PRIOR_COUNT = 0.1

# A gate combines the nibble position (high or low) with the bucketed count of the word context.
_CONFIDENCE_THRESHOLDS = [3, 24, 400]
_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_MAX_LOGIT = 15

# A weight matrix connects each (predictor, bit) input only to the same bit of each gate.
_SAME_BIT_MASK = np.tile(
    np.eye(4, dtype=np.float32), (len(PREDICTORS), _CONFIDENCE_LEVELS)
)

_BLOCK_BYTES = 128
_TEXTS_PER_BATCH = 96
_CHUNK_SIZE = 1 << 15
_MIXER_RATE = np.float32(0.004)
_REFINER_RATE = 0.001
_MAX_CHANGE = 0.1


class EncodedTexts:
    """Model input: texts with each word lowercased and followed by a space, then a final newline.

    Text `i` has `sizes[i]` bytes and is padded to fill whole rows of `codes`, from row `starts[i]`.
    Each code is an index into `windows`, which is much shorter because most windows are duplicates.
    """

    def __init__(self, texts: list[bytes]) -> None:
        normalized = list(map(_normalize_text, texts))
        self.sizes = np.fromiter(map(len, normalized), np.int64)
        block_counts = (self.sizes + _HISTORY_BYTES) // _BLOCK_BYTES + 1
        self.starts = sizes_to_offsets(block_counts)[:-1]
        padded = map(bytes.ljust, normalized, (block_counts * _BLOCK_BYTES).tolist())
        self.windows, codes = _encode_windows(
            b"".join([b" " * _HISTORY_BYTES, *padded])
        )
        self.codes = codes.reshape(-1, _BLOCK_BYTES)

    def count(self, table: np.ndarray, weight: int = 1) -> None:
        """Add `weight` to `table` in place for every (context, nibble) occurrence in the texts."""
        window_counts = np.zeros(len(self.windows), table.dtype)
        np.add.at(window_counts, self.codes.ravel(), table.dtype.type(weight))
        window_counts[_is_padding(self.windows)] = 0
        for chunk in _stretches(len(window_counts)):
            for indices in _compute_table_indices(
                self.windows[chunk], len(table)
            ).reshape(2 * len(PREDICTORS), -1):
                np.add.at(table, indices, window_counts[chunk])


class Predictors:
    """Lookup tables with the four bit logits of each entry and the confidence level of each row."""

    def __init__(self, counts: np.ndarray) -> None:
        self.logits = np.zeros(len(counts), np.uint32)
        self.evidence = np.zeros(len(counts) // _NIBBLES, np.uint8)
        rows = counts.reshape(-1, _NIBBLES)
        nonzero_rows = np.flatnonzero(rows.any(axis=1))
        for chunk in np.array_split(nonzero_rows, len(nonzero_rows) // _CHUNK_SIZE + 1):
            self.logits.reshape(-1, _NIBBLES)[chunk] = _compute_path_logits(rows[chunk])
            self.evidence[chunk] = np.searchsorted(
                _CONFIDENCE_THRESHOLDS, rows[chunk].sum(axis=1), "right"
            )

    def predict(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (predictor, bit) logits and a gate per window and nibble. Padding logits are 0."""
        logits = np.empty((len(windows), 2, len(PREDICTORS)), np.uint32)
        gates = np.empty((len(windows), 2), np.uint8)
        for chunk in _stretches(len(windows)):
            table_indices = _compute_table_indices(windows[chunk], len(self.logits))
            for nibble in range(2):
                gates[chunk, nibble] = self.evidence.take(
                    table_indices[-1, nibble] >> 4, mode="wrap"
                )
                for predictor, indices in enumerate(table_indices[:, nibble]):
                    logits[chunk, nibble, predictor] = self.logits.take(
                        indices, mode="wrap"
                    )
        logits[_is_padding(windows)] = 0
        return logits.view(np.int8), gates

    def __setstate__(self, state: dict[str, np.ndarray]) -> None:
        """Copy unpickled tables into NumPy-owned memory, where huge pages speed up random reads."""
        vars(self).update({name: table.copy() for name, table in state.items()})


@dataclass(frozen=True)
class Mixer:
    """Mixer weights by gate, predictor and bit, and refiner gains by logit magnitude."""

    weights: np.ndarray
    gains: np.ndarray

    @classmethod
    def plain(cls) -> "Mixer":
        """Return an untrained mixer that averages the predictors and applies no refinement."""
        weights = np.tile(_SAME_BIT_MASK / len(PREDICTORS), (1, 2, 1, 1))
        return cls(weights, np.ones((1, _MAX_LOGIT + 1), np.float32))

    @classmethod
    def trained(cls, predictors: Predictors, encoded: EncodedTexts) -> "Mixer":
        """Train a mixer on the given texts, starting from uniform weights."""
        return cls.plain().taught(predictors, encoded)

    def taught(self, predictors: Predictors, encoded: EncodedTexts) -> "Mixer":
        """Train a copy of this mixer on each text and return their length-weighted average."""
        if not len(encoded.sizes):
            return self
        length_fractions = encoded.sizes / encoded.sizes.sum()
        weights = 0
        gains = 0
        for text_indices, _, adapted in self._read(predictors, encoded):
            weights += np.tensordot(
                length_fractions[None, text_indices], adapted.weights, 1
            )
            gains += length_fractions[None, text_indices] @ adapted.gains
        return Mixer(weights, gains)

    def bits(self, predictors: Predictors, encoded: EncodedTexts) -> np.ndarray:
        """Return each text's code length in bits, adapting a separate copy of the mixer to each."""
        code_lengths = np.zeros(len(encoded.sizes))
        for text_indices, batch_code_lengths, _ in self._read(predictors, encoded):
            code_lengths[text_indices] = batch_code_lengths
        return code_lengths

    def _read(
        self, predictors: Predictors, encoded: EncodedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, "Mixer"]]:
        """Score texts in batches, yielding their indices, code lengths and final mixer states."""
        longest_first = np.argsort(-encoded.sizes)
        # Unpickled arrays propagate a copy of their dtype, making `np.add.at` many times slower.
        state = [
            array.astype(np.float32).view(np.float32)
            for array in (self.weights, self.gains)
        ]
        predictions = predictors.predict(encoded.windows)
        for start in range(0, len(longest_first), _TEXTS_PER_BATCH):
            text_indices = longest_first[start : start + _TEXTS_PER_BATCH]
            weights, gains = (
                np.repeat(array, len(text_indices), axis=0) for array in state
            )
            yield text_indices, _compute_code_lengths(
                predictions, encoded, text_indices, weights, gains
            ), Mixer(weights, gains)


def _normalize_text(text: bytes) -> bytes:
    normalized = text.translate(_NORMALIZATION_TABLE)
    while len(collapsed := normalized.replace(b"  ", b" ")) < len(normalized):
        normalized = collapsed
    return (normalized.rstrip() + b" ").lstrip() + _END_OF_TEXT


def _stretches(length: int) -> list[slice]:
    """Return slices that split an array into chunks small enough for the CPU cache."""
    return [
        slice(start, start + _CHUNK_SIZE) for start in range(0, length, _CHUNK_SIZE)
    ]


def _encode_windows(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary of windows and an index into it for each byte after the initial history.

    A cache holds the latest window for each hash. On a mismatch, the window is appended as a new
    entry, so hash collisions add a little time but never affect the result.
    """
    raw_windows = np.ndarray(len(data) - _HISTORY_BYTES, ">u8", data, strides=(1,))
    history = sliding_window_view(np.frombuffer(data, np.uint8), _HISTORY_BYTES)[:-1].T[
        :0:-1
    ]
    dictionary = np.zeros(len(raw_windows) + 1, np.uint64)
    num_entries = 1
    codes = np.empty(len(raw_windows), np.int32)
    cache = np.zeros(1 << _MEMO_BITS, np.int32)
    for chunk in _stretches(len(codes)):
        windows = _CONTEXT_MASKS.take(_word_context_bits(history[:, chunk]))
        windows &= raw_windows[chunk]
        hashes = (windows * _HASH_MULTIPLIER_1 >> 64 - _MEMO_BITS).view(np.int64)
        chunk_codes = cache.take(hashes, out=codes[chunk], mode="wrap")
        misses = np.flatnonzero(dictionary.take(chunk_codes, mode="wrap") != windows)
        dictionary[num_entries : num_entries + len(misses)] = windows[misses]
        chunk_codes[misses] = cache[hashes[misses]] = np.arange(
            num_entries, num_entries + len(misses), dtype=np.int32
        )
        num_entries += len(misses)
    return dictionary[:num_entries].copy(), codes


def _is_padding(windows: np.ndarray) -> np.ndarray:
    return np.isin(windows.astype(np.uint16), _PADDING, kind="sort")


def _word_context_bits(history: Iterable[np.ndarray]) -> np.ndarray:
    """Return the context length in bits back to the last space. `history` is newest byte first."""
    candidate_lengths = (
        (prev_bytes != ord(" ")).view(np.uint8) * np.uint8(64) + np.uint8(8 * lag)
        for lag, prev_bytes in enumerate(history, start=1)
    )
    return reduce(np.minimum, candidate_lengths, np.uint8(8 * _HISTORY_BYTES))


def _compute_table_indices(windows: np.ndarray, table_size: int) -> np.ndarray:
    """Return the table indices for each window's current byte, by predictor and nibble."""
    window_bytes = windows.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    word_bits = _word_context_bits(
        window_bytes[:, lag].copy() for lag in range(1, _HISTORY_BYTES)
    )
    history = windows >> 8
    extra_bits = (table_size // TABLE_SIZE).bit_length() - 1
    nibbles = np.stack([window_bytes[:, 0] >> 4, window_bytes[:, 0] & 15]).astype(
        np.uint64
    )
    high_nibble_hash = (nibbles[0] + 1) * _HASH_MULTIPLIER_2
    table_indices = np.empty((len(PREDICTORS), *nibbles.shape), np.uint64)
    for indices, (order, hash_bits), row_offset in zip(
        table_indices, PREDICTORS, _PREDICTOR_ROW_OFFSETS, strict=False
    ):
        context_bits = np.uint64(8 * order) if order else word_bits.astype(np.uint64)
        np.multiply(
            history & (1 << context_bits) - 1, _HASH_MULTIPLIER_1, out=indices[0]
        )
        np.add(indices[0], high_nibble_hash, out=indices[1])
        indices >>= 64 - hash_bits - extra_bits
        indices += row_offset << extra_bits
        indices <<= 4
        indices |= nibbles
    return table_indices.view(np.int64)


def _compute_path_logits(rows: np.ndarray) -> np.ndarray:
    """For each nibble value, compute the log odds of each bit given the preceding bits."""
    path_logits = np.empty((len(rows), _NIBBLES, 4), np.int8)
    counts = rows.astype(np.float32)
    for bit in reversed(range(4)):
        zero_counts = counts[:, 0::2]
        one_counts = counts[:, 1::2]
        log_odds = np.log((one_counts + _PRIOR_COUNT) / (zero_counts + _PRIOR_COUNT))
        quantized = np.clip(np.rint(log_odds / _LOGIT_STEP), -127, 127).astype(np.int8)
        prefixes = np.arange(_NIBBLES) >> 3 - bit
        path_logits[:, :, bit] = quantized[:, prefixes >> 1] * (
            2 * (prefixes & 1) - 1
        ).astype(np.int8)
        counts = zero_counts + one_counts
    return path_logits.view(np.uint32)[:, :, 0]


def _compute_code_lengths(
    predictions: tuple[np.ndarray, np.ndarray],
    encoded: EncodedTexts,
    texts: np.ndarray,
    weights: np.ndarray,
    gains: np.ndarray,
) -> np.ndarray:
    """Return code lengths for `texts` (indices, longest first), updating each state in place."""
    (logits, gates), sizes, starts = (
        predictions,
        encoded.sizes[texts],
        encoded.starts[texts],
    )
    # Padding logits have zero gradient and cost one bit each, so subtract that cost up front.
    code_lengths = -8.0 * (-sizes % _BLOCK_BYTES)
    for block, offset in enumerate(range(0, sizes.max(), _BLOCK_BYTES)):
        num_active = np.count_nonzero(sizes > offset)
        codes = encoded.codes.take(starts[:num_active] + block, axis=0).astype(np.intp)
        inputs = logits.take(codes, axis=0, mode="wrap").astype(np.float32)
        mixed_logits = _mix_logits(
            inputs, gates.take(codes, axis=0, mode="wrap"), weights[:num_active]
        )
        code_lengths[:num_active] += _compute_refined_bits(
            mixed_logits, gains[:num_active]
        )
    return code_lengths


def _mix_logits(
    inputs: np.ndarray, gates: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Mix the logits for one block of each text, then update `weights` by gradient descent."""
    gate_buffer = np.empty_like(inputs)
    inputs = inputs.swapaxes(1, 2)
    buffer_view = gate_buffer.swapaxes(1, 2)
    np.matmul(inputs, weights * _LOGIT_STEP, out=buffer_view)
    # View each nibble's four float32 logits as one complex128 to gather and scatter them together.
    nibbles = gate_buffer.view(np.complex128).ravel()
    gate_indices = np.arange(0, len(nibbles), _CONFIDENCE_LEVELS)
    gate_indices += gates.ravel()
    mixed_logits = nibbles.take(gate_indices, mode="wrap").view(np.float32)
    mixed_logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=mixed_logits)

    scaled_errors = np.exp(mixed_logits)
    scaled_errors += 1
    np.divide(_MIXER_RATE * _LOGIT_STEP, scaled_errors, out=scaled_errors)
    gate_buffer.view(np.uint8).fill(0)
    nibbles[gate_indices] = scaled_errors.view(np.complex128)
    weight_updates = inputs.swapaxes(2, 3) @ buffer_view
    weight_updates *= _SAME_BIT_MASK
    weights += weight_updates.clip(-_MAX_CHANGE, _MAX_CHANGE, out=weight_updates)
    return mixed_logits.reshape(len(weights), -1)


def _compute_refined_bits(mixed_logits: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Score one block per text in bits, scaling logits by per-magnitude gains, and update those."""
    gain_indices = np.abs(mixed_logits).astype(np.int16)
    gain_indices += np.arange(0, gains.size, gains.shape[1], dtype=np.int16)[:, None]
    gain_indices = gain_indices.astype(np.intp)
    inverse_probs = (-gains).take(gain_indices, mode="wrap")
    inverse_probs *= mixed_logits
    np.exp(inverse_probs, out=inverse_probs)
    inverse_probs += 1
    mixed_logits -= mixed_logits / inverse_probs
    gradients = np.zeros(gains.size, np.float32)
    np.add.at(gradients, gain_indices.ravel(), mixed_logits.ravel())
    gains += (
        (_REFINER_RATE * gradients).clip(-_MAX_CHANGE, _MAX_CHANGE).reshape(gains.shape)
    )
    gains.clip(0.05, 2, out=gains)

    # Take one logarithm per product of 16 inverse probabilities, which cannot overflow a double.
    halves = inverse_probs.reshape(len(gains), 2, 8, -1)
    return np.log2((halves[:, 0] * halves[:, 1]).astype(float).prod(axis=1)).sum(axis=1)
