"""Vectorized shingle operations on documents and document pairs, used by substring dedup tasks.

Positions are shingle offsets, and a shingle's position is that of its first word. Intervals are
half-open `(start, end)` pairs, and a *run* is a span of exactly the minimum match length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from marketframe.llm.batches import Words, as_bytes, sizes_to_offsets

SEEN_EARLIER = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Multiplying by this permutes 32-bit positions; multiplying by its modular inverse restores them.
_PERMUTATION_MULTIPLIER = np.uint32(0x9E3779B1)
_PERMUTATION_INVERSE = np.uint32(pow(int(_PERMUTATION_MULTIPLIER), -1, 2**32))

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes for a batch of texts. Text `i` maps to `hashes[starts[i]:ends[i]]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        words = Words.split(pc.ascii_lower(texts))
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
        )
        padded = np.concatenate(
            [word_hashes[words.codes], np.zeros(shingle_words, np.uint64)]
        )
        hashes = np.zeros(len(words.codes) + 1, np.uint64)
        for offset in range(shingle_words):
            hashes += padded[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        starts = words.bounds[:-1].astype(np.int64)
        return cls(
            hashes, starts, np.maximum(starts, words.bounds[1:] - shingle_words + 1)
        )

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.starts[text] : self.ends[text]]


def build_compact_windows(
    shingles: Shingles, seed: int, run_length: int
) -> dict[str, np.ndarray]:
    """Build each text's Cartesian tree for one hash seed, pruning subtrees shorter than a run.

    A node holds the minimum hash in its subtree's range, so it is the min-hash of every subsequence
    in that range that contains it. Returns each node's `text` index, its `min_hash`, and the
    interval from `start` to `end` in which its runs begin. Every run belongs to exactly one node,
    and n shingles produce about 2n / (run_length + 1) nodes.
    """
    multiplier = np.uint64(xxh3_64_intdigest(b"", seed=seed) | 1)
    hashes = shingles.hashes * multiplier
    # Pack the position into the low 32 bits so the minimum key also gives its location. Permuting
    # the positions keeps the tree of a repetitive text from degenerating into a chain.
    text_offsets = np.repeat(
        shingles.starts, np.diff(shingles.starts, append=len(hashes))
    )
    permuted = (np.arange(len(hashes)) - text_offsets).astype(
        np.uint32
    ) * _PERMUTATION_MULTIPLIER
    keys = hashes & np.uint64(0xFFFFFFFF00000000) | permuted

    nodes = [np.empty((4, 0), np.int64)]
    level = np.stack([np.arange(len(shingles.starts)), shingles.starts, shingles.ends])
    while (level := level[:, level[2] - level[1] >= run_length]).size:
        text_idx, left, right = level
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], level[1:].T.ravel())[::2]
        root = (
            shingles.starts[text_idx]
            + min_keys.astype(np.uint32) * _PERMUTATION_INVERSE
        )
        nodes.append(np.stack([text_idx, left, root, right]))
        level = np.stack(
            [(text_idx, left, root), (text_idx, root + 1, right)], axis=2
        ).reshape(3, -1)

    text_idx, left, root, right = (all_nodes := np.hstack(nodes))[
        :, np.argsort(all_nodes[2])
    ]
    text_offset = shingles.starts[text_idx]
    return {
        "text": text_idx,
        "min_hash": hashes[root].view(np.int64),
        "start": (np.maximum(left, root - run_length + 1) - text_offset).astype(
            np.int32
        ),
        "end": (np.minimum(root, right - run_length) + 1 - text_offset).astype(
            np.int32
        ),
    }


def covered(
    starts: np.ndarray, ends: np.ndarray, min_depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal intervals covered by at least `min_depth` inputs, using a sweep line."""
    starts, ends = np.sort(starts), np.sort(ends)
    points = np.sort(np.concatenate([starts, ends]))
    is_covered = (
        starts.searchsorted(points, "right") - ends.searchsorted(points, "right")
        >= min_depth
    )
    bounds = points[is_covered != np.concatenate([[False], is_covered[:-1]])]
    return bounds[::2], bounds[1::2]


def get_covered_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct positions covered by any of the intervals."""
    return expand_intervals(*covered(starts, ends))[0]


def expand_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated positions of all intervals and each position's interval index."""
    interval_ids = np.arange(len(starts)).repeat(ends - starts)
    return (
        np.arange(len(interval_ids))
        + (starts - sizes_to_offsets(ends - starts)[:-1])[interval_ids],
        interval_ids,
    )


def compute_run_hashes(hashes: np.ndarray, run_length: int) -> np.ndarray:
    """Hash the run at each position. A sum suffices because overlapping shingles encode order."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return (
        prefix_sums[run_length:] - prefix_sums[: max(len(prefix_sums) - run_length, 0)]
    )


def hash_for_partitioning(keys: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each 64-bit key for even partitioning."""
    mixed = keys.view(np.uint64) * _HASH_MULTIPLIER
    return ((mixed ^ mixed >> np.uint64(29)) * _HASH_MULTIPLIER >> np.uint64(16)).view(
        np.int64
    )


def find_first_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash's first occurrence.

    Avoids a sort by bucketing on the high bits and recursing on collisions.
    """
    bits = len(hashes).bit_length()
    hashes = hashes.view(np.uint64) * _HASH_MULTIPLIER
    buckets = (hashes >> np.uint64(64 - bits)).view(np.int64)
    first_in_bucket = np.full(1 << bits, len(hashes))
    np.minimum.at(first_in_bucket, buckets, np.arange(len(hashes)))
    first_idx = first_in_bucket[buckets]
    if len(collisions := np.flatnonzero(hashes[first_idx] != hashes)):
        first_idx[collisions] = collisions[find_first_occurrences(hashes[collisions])]
    return first_idx


def may_extend_cuts(
    windows: np.ndarray,
    seen: np.ndarray,
    cuts: tuple[np.ndarray, np.ndarray],
    run_length: int,
    min_shared: int,
) -> np.ndarray:
    """Return a mask of the windows that could extend `cuts`, the intervals marked for removal.

    A window qualifies if at least `min_shared` of its `seen` positions fit within one run and no
    single cut already covers all of its `seen` positions.
    """
    low, high = seen.searchsorted(windows)
    last_positions = seen[min_shared - 1 :]
    dense_starts = np.flatnonzero(
        last_positions - seen[: len(last_positions)] < run_length
    )
    is_candidate = dense_starts.searchsorted(low) < dense_starts.searchsorted(
        high - min_shared + 1
    )
    candidates = np.flatnonzero(is_candidate)
    cut_ends = np.concatenate([[0], cuts[1]])[
        cuts[0].searchsorted(seen[low[candidates]], "right")
    ]
    is_candidate[candidates] = seen[high[candidates] - 1] >= cut_ends
    return is_candidate


def classify_shared_shingles(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Label each shingle `SEEN_EARLIER` if a smaller id has it, 1 if only larger ids do, else 0."""
    first_idx = find_first_occurrences(hashes)
    min_ids = ids.copy()
    cross_doc_idx = np.flatnonzero(ids != ids[first_idx])
    np.minimum.at(min_ids, first_idx[cross_doc_idx], ids[cross_doc_idx])
    is_shared = np.zeros(len(hashes), np.uint8)
    is_shared[first_idx[cross_doc_idx]] = 1
    labels = is_shared[first_idx]
    labels[ids > min_ids[first_idx]] = SEEN_EARLIER
    return labels


def find_distinct_overlaps(
    targets: list[np.ndarray],
    sources: list[np.ndarray],
    source_limits: np.ndarray,
    min_shared: int,
) -> Iterator[np.ndarray]:
    """Yield, per target window, the indices of sources sharing at least `min_shared` shingles.

    Target `i` is compared with the first `source_limits[i]` source windows. Sources that share the
    same shingles at the same relative offsets are equally similar to every part of the target, so
    only the first is kept. A zero marks a missing shingle.
    """
    targets = [target[target > 0] for target in targets]
    vocabulary = np.unique(np.concatenate(targets))
    sizes = np.fromiter(map(len, sources), np.int64)
    is_filled = np.arange(sizes.max()) < sizes[:, None]
    hits, hit_codes = _find_in_sorted(vocabulary, np.concatenate(sources))
    codes = np.full(is_filled.shape, len(vocabulary))
    codes.ravel()[np.flatnonzero(is_filled)[hits]] = hit_codes
    rows = np.flatnonzero((codes < len(vocabulary)).sum(axis=1) >= min_shared)
    codes = codes[rows]
    for i, (target, limit) in enumerate(
        zip(targets, rows.searchsorted(source_limits), strict=True)
    ):
        lookup = np.zeros(len(vocabulary) + 1, np.min_scalar_type(len(target)))
        lookup[vocabulary.searchsorted(target)] = np.arange(1, len(target) + 1)
        overlaps = lookup.take(codes[:limit])
        candidates = np.flatnonzero(np.count_nonzero(overlaps, axis=1) >= min_shared)
        if len(candidates) > 1:
            overlaps, width = overlaps[candidates], overlaps.shape[1]
            offsets = np.arange(len(candidates)) * 2 * width + (overlaps > 0).argmax(
                axis=1
            )
            padded = np.hstack([overlaps, np.zeros_like(overlaps)])
            itemsize = lookup.itemsize
            sliding_view = np.ndarray(
                padded.size - width, f"S{width * itemsize}", padded, strides=(itemsize,)
            )
            candidates = candidates[
                np.unique(sliding_view[offsets], return_index=True)[1]
            ]
        yield rows[candidates]


class ComparisonBatch:
    """Vectorized comparison of segments of later documents with excerpts of earlier ones.

    The later document is the *target* and the earlier one is the *source*. `hashes` and `positions`
    cover all documents. `target_idx` and `source_idx` index into them, ordered by segment and by
    pair respectively. `segment_ids` gives each target shingle's segment, and `target_pair_ids` and
    `source_pair_ids` give each shingle's pair.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        positions: np.ndarray,
        target_idx: np.ndarray,
        segment_ids: np.ndarray,
        target_pair_ids: np.ndarray,
        source_idx: np.ndarray,
        source_pair_ids: np.ndarray,
    ) -> None:
        # Salt each hash with its pair id so shingles only match within the same pair.
        self._ours = (
            hashes[target_idx] + target_pair_ids.view(np.uint64) * _HASH_MULTIPLIER
        )
        self._theirs = (
            hashes[source_idx] + source_pair_ids.view(np.uint64) * _HASH_MULTIPLIER
        )
        self._stretches = segment_ids
        self._positions = positions[source_idx]
        first_idx = find_first_occurrences(np.concatenate([self._theirs, self._ours]))
        is_repeat = first_idx < np.arange(len(first_idx))
        first_idx = first_idx[len(source_idx) :]
        self._here = np.flatnonzero(first_idx < len(source_idx))
        self._there = first_idx[self._here]
        self._their_repeats = np.flatnonzero(is_repeat[: len(source_idx)])
        self._own_repeats = np.flatnonzero(
            is_repeat[len(source_idx) :] & (first_idx >= len(source_idx))
        )
        self._shared_repeats = np.flatnonzero(np.bincount(self._there)[self._there] > 1)

    def matches(self, run_length: int, threshold: float) -> np.ndarray:
        """Return the starts and ends of target spans that match part of their source.

        A match has at least `run_length` shingles and a Jaccard similarity of at least `threshold`.
        """
        blocks = self._pieces()
        return np.hstack(
            [
                self._verbatim(blocks, run_length),
                *self._similar(blocks, run_length, threshold),
            ]
        )

    def _gaps(self, indices: np.ndarray) -> np.ndarray:
        """Return the larger of the target and source gaps after each given shared shingle."""
        target_gaps = self._here[indices + 1] - self._here[indices]
        source_gaps = (
            self._positions[self._there[indices + 1]]
            - self._positions[self._there[indices]]
        )
        return np.maximum(target_gaps, np.abs(source_gaps))

    def _pieces(self) -> np.ndarray:
        """Return the boundaries of blocks of shared shingles that are consecutive on both sides.

        A block is either a match or too short to be one, so it never needs splitting. Where repeats
        leave no gap between adjacent blocks, each of their shingles becomes its own block.
        """
        is_boundary = (np.diff(self._here) != 1) | (np.diff(self._there) != 1)
        is_boundary |= np.diff(self._positions[self._there]) != 1
        is_boundary |= np.diff(self._stretches[self._here]) != 0
        bounds = np.flatnonzero(
            np.concatenate([[True], is_boundary, [len(self._here) > 0]])
        )
        adjacent = np.flatnonzero(self._gaps(bounds[1:-1] - 1) == 1)
        return np.union1d(
            bounds, expand_intervals(bounds[adjacent], bounds[adjacent + 2])[0]
        )

    def _verbatim(self, blocks: np.ndarray, run_length: int) -> np.ndarray:
        last_positions = self._here[run_length - 1 :]
        full_runs = np.flatnonzero(
            last_positions - self._here[: len(last_positions)] < run_length
        )
        starts = self._here[full_runs]
        is_exact = (
            full_runs + run_length <= blocks[1:].repeat(np.diff(blocks))[full_runs]
        )
        if not is_exact.all():
            target_runs = pa.array(
                compute_run_hashes(self._ours, run_length)[starts[~is_exact]]
            )
            source_runs = pa.array(compute_run_hashes(self._theirs, run_length))
            is_exact[~is_exact] = pc.is_in(
                target_runs, source_runs.filter(pc.is_in(source_runs, target_runs))
            )
        starts = starts[is_exact]
        starts = starts[
            self._stretches[starts] == self._stretches[starts + run_length - 1]
        ]
        low, high = self._chains(starts, run_length)
        return np.stack([starts[low], starts[high - 1] + run_length])

    def _chains(
        self, positions: np.ndarray, max_gap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split `positions` into index ranges at segment boundaries and gaps over `max_gap`."""
        is_boundary = (np.diff(positions) > max_gap) | (
            np.diff(self._stretches[positions]) > 0
        )
        bounds = np.flatnonzero(
            np.concatenate([[True], is_boundary, [len(positions) > 0]])
        )
        return bounds[:-1], bounds[1:]

    def _similar(
        self, blocks: np.ndarray, run_length: int, threshold: float
    ) -> Iterator[np.ndarray]:
        """Yield similar spans of shared blocks. Split failing spans at the widest gap and retry."""
        target_idx = self._here
        gaps = self._gaps(blocks[1:-1] - 1)
        source_first = self._there[blocks[:-1]]
        source_last = self._there[blocks[1:] - 1]
        pending = blocks.searchsorted(self._chains(target_idx, run_length))
        min_shared = max(threshold * run_length, 2)
        while (
            pending := pending[:, blocks[pending[1]] - blocks[pending[0]] >= min_shared]
        ).size:
            block_idx = expand_intervals(*pending)[0]
            offsets = sizes_to_offsets(pending[1] - pending[0])[:-1]
            first = np.minimum.reduceat(source_first[block_idx], offsets)
            last = np.maximum.reduceat(source_last[block_idx], offsets)
            is_similar = self._are_similar(
                *blocks[pending], first, last, run_length, threshold
            )
            low, high = blocks[pending[:, is_similar]]
            yield np.stack([target_idx[low], target_idx[high - 1] + 1])
            low, high = pending[:, ~is_similar & (pending[1] - pending[0] > 1)]
            gap_idx, span_ids = expand_intervals(low, high - 1)
            max_gaps = np.maximum.reduceat(
                gaps[gap_idx], sizes_to_offsets(high - 1 - low)[:-1]
            )
            widest = np.flatnonzero(gaps[gap_idx] == max_gaps[span_ids])
            tie_counts = np.bincount(span_ids[widest])
            split_idx = (
                gap_idx[widest[sizes_to_offsets(tie_counts)[:-1] + tie_counts // 2]] + 1
            )
            pending = np.hstack([(low, split_idx), (split_idx, high)])

    def _are_similar(
        self,
        low: np.ndarray,
        high: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        run_length: int,
        threshold: float,
    ) -> np.ndarray:
        """Check which span pairs meet the minimum length and the Jaccard similarity threshold.

        Each target span covers shared shingles `low` to `high` (exclusive). Its source span covers
        `first` to `last` (inclusive) and must be contiguous.
        """
        num_shared = high - low
        start = self._here[low]
        end = self._here[high - 1] + 1
        is_eligible = self._positions[last] - self._positions[first] == last - first
        is_eligible &= np.minimum(end - start, last - first + 1) >= run_length

        # Lengths determine the Jaccard similarity, but only bound it when shingles repeat.
        union_size = (end - start) + (last - first + 1) - num_shared
        lower_bound = (
            num_shared - _count_between(self._shared_repeats, low, high)
        ) / union_size
        union_size -= _count_between(self._own_repeats, start, end)
        union_size -= _count_between(self._their_repeats, first, last + 1)
        is_similar = is_eligible & (num_shared / union_size >= threshold)
        for i in np.flatnonzero(is_similar & (lower_bound < threshold)).tolist():
            target_set = set(self._ours[start[i] : end[i]].tolist())
            source_set = set(self._theirs[first[i] : last[i] + 1].tolist())
            overlap = len(target_set & source_set)
            is_similar[i] = (
                overlap / (len(target_set) + len(source_set) - overlap) >= threshold
            )
        return is_similar


def remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove disjoint word intervals from a text, keeping a line break next to an interior cut."""
    is_space = np.concatenate(
        [[True], _IS_SPACE[np.frombuffer(text, np.uint8)], [True]]
    )
    bounds = np.concatenate(
        [[0], np.flatnonzero(is_space[1:] != is_space[:-1]), [len(text)]]
    )
    spaces = bounds.reshape(
        -1, 2
    )  # Whitespace spans before each word and after the last
    parts, cursor = [], 0
    for start, end in zip(starts, ends, strict=True):
        parts.append(text[cursor : spaces[start, 0]])
        if start > 0 and end < len(spaces) - 1:
            separators = (text[slice(*spaces[word_idx])] for word_idx in (start, end))
            parts.append(max(separators, key=lambda separator: separator.count(b"\n")))
        cursor = spaces[end, 1]
    return b"".join([*parts, text[cursor:]])


def _count_between(
    sorted_values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return sorted_values.searchsorted(ends) - sorted_values.searchsorted(starts)


def _find_in_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys found in a sorted array and their first positions in it."""
    positions = np.searchsorted(sorted_values, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    hits = in_bounds[sorted_values[positions[in_bounds]] == keys[in_bounds]]
    return hits, positions[hits]
