"""Byte-level BPE tokenization, implemented as a tree reduction.

Encodings form a monoid: the product of two is the encoding of their concatenated bytes. A piece of
text can therefore be encoded by encoding its halves and joining them, which only needs to inspect
the tokens near the boundary. The token IDs match those from merging the whole piece by rank.
"""

import base64
import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import Words, map_texts, numpy_lists, get_text_slices
from marketframe.llm.word_memo import WordTokenCache

# Pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 6
_LEAF_IDS = 256
_MAX_CACHED_WINDOWS = 1 << 17
_MAX_CACHE_KEY_BYTES = 32

Tokens = tuple[int, ...]


class BytePairCodec:
    """BPE column functions backed by a rank file with one Base64 token and its rank per line.

    The file is read only on the driver and broadcast to the executors.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        self._definition = spark.sparkContext.broadcast(
            (Path(ranks_path).read_bytes(), pattern)
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token IDs, without special tokens. Null or empty text yields no IDs."""
        broadcast_config = self._definition

        def encode(texts: pa.Array) -> pa.Array:
            return _get_cached_encoder(*broadcast_config.value).encode_texts(texts)

        return map_texts(F.make_valid_utf8(text), encode, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes. Nulls are skipped, and an unknown ID raises an error."""
        broadcast_config = self._definition

        def decode(id_lists: pa.Array) -> pa.Array:
            return _get_cached_encoder(*broadcast_config.value).decode_lists(id_lists)

        # For an absent ID, `array_contains` returns null instead of false if the array has a null.
        non_null_ids = F.when(
            F.array_contains(ids, -1).isNull(), F.array_compact(ids)
        ).otherwise(ids)
        return F.arrow_udf(decode, "binary")(non_null_ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one Python UDF, returning a struct of `ids` and `decoded`."""
        broadcast_config = self._definition

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _get_cached_encoder(*broadcast_config.value)
            for texts in batches:
                for chunk in get_text_slices(texts):
                    ids = encoder.encode_texts(texts[chunk])
                    columns = [ids, encoder.decode_lists(ids)]
                    yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])

        valid_text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
        return F.arrow_udf(encode_and_decode, "ids array<int>, decoded binary")(
            valid_text
        )


class TreeEncoder:
    """The BPE encoder that runs inside each task."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._pattern = regex.compile(pattern)
        self._merge_short = lru_cache(_MAX_CACHED_WINDOWS)(self._merge)
        self._pieces = WordTokenCache(
            lambda pieces: [self.encode_piece(x.encode()) for x in pieces]
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        pieces = pa.array(
            map(self._pattern.findall, texts.to_pylist()),
            pa.list_(pa.string()),
            size=len(texts),
        )
        return self._pieces.encode(Words.of(pieces.values, pieces.offsets.to_numpy()))

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        return pa.array(
            [self.decode(ids.tolist()) for ids in numpy_lists(id_lists)], pa.binary()
        )

    def encode_piece(self, piece: bytes) -> Tokens:
        """Encode a piece. A vocabulary match is one token, even if no merge order produces it."""
        return (self._ranks[piece],) if piece in self._ranks else self.reduce(piece)

    def reduce(self, data: bytes) -> Tokens:
        if len(data) <= _LEAF_BYTES:
            return self._merge_short(data)
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings by re-encoding a window at their boundary, doubling it until stable.

        This is the monoid product. A token sequence is a valid encoding if and only if every
        adjacent pair is one (Berglund and van der Merwe, NCMA 2023). If the window's first and last
        tokens are unchanged, every adjacent pair in the result also occurs in `left`, `right` or
        the window, all of which are valid encodings. Tokens outside the window thus cannot change.
        """
        if not left or not right:
            return left + right
        num_left = num_right = 1
        while True:
            data = self._bytes_of(left[-num_left:] + right[:num_right])
            window = (
                self._merge_short if len(data) <= _MAX_CACHE_KEY_BYTES else self._merge
            )(data)
            left_stable = num_left >= len(left) or window[0] == left[-num_left]
            right_stable = num_right >= len(right) or window[-1] == right[num_right - 1]
            if left_stable and right_stable:
                return left[:-num_left] + window + right[num_right:]
            num_left *= 1 if left_stable else 2
            num_right *= 1 if right_stable else 2

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token IDs by tree reduction, concatenating the bytes of the two halves."""
        if len(ids) <= _LEAF_IDS:
            return self._bytes_of(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _bytes_of(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))

    def _merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window by repeatedly merging the lowest-ranked pair, leftmost first."""
        get_rank, size = self._ranks.get, len(data)
        # Doubly linked list indexed by token start offset: the token's end offset (0 once it is
        # merged into the previous token) and the previous token's start offset.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = ((get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if ends[start] != boundary or ends[boundary] != end:
                continue
            ends[start], ends[boundary], prev_starts[end] = end, 0, start
            for low, middle, high in (
                (prev_starts[start], start, end),
                (start, end, ends[end]),
            ):
                if (
                    low >= 0
                    and high <= size
                    and (rank := get_rank(data[low:high])) is not None
                ):
                    heapq.heappush(heap, (rank, low, middle, high))
        return tuple(self._ranks[data[i : ends[i]]] for i in range(size) if ends[i])


@lru_cache(maxsize=1)
def _get_cached_encoder(rank_file: bytes, pattern: str) -> TreeEncoder:
    """Return the worker process's encoder, reusing it and its caches across tasks."""
    return TreeEncoder(rank_file, pattern)
