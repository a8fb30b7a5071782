"""Packing documents into training sequences by bounded-space best fit (Csirik and Johnson, 2001).

Each partition packs its documents in a single pass, so the corpus is never shuffled. Only the
windows that remain underfilled at the end of a partition are shuffled and merged.
"""

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import count, islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import numpy_lists, split_batches_by_bytes
from marketframe.llm.documents import doc_id, text_or_empty
from marketframe.llm.steps import write_step
from marketframe.llm.tokenizing import shared_encoder
from marketframe.llm.word_memo import TOKEN_IDS

_NUMERIC_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]
_PIECES_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids array<int>"]
)
_PIECES_ARROW_SCHEMA = pa.schema(
    {**dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()), "ids": TOKEN_IDS}
)

# A sequence id has the partition id in its high bits and a counter in this many low bits.
_COUNTER_BITS = 32
_PARTITIONS_PER_MERGE = 4
_PIECES_PER_BATCH = 1024

_get_remaining_capacity = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Sequences hold `length` tokens, and each partition keeps up to `open_windows` of them open. A
    document that fits in a sequence is split only to avoid emitting a sequence with more than
    `max_padding` padding tokens. `end_id` is appended to every document.
    """

    length: int = 4096
    open_windows: int = 64
    max_padding: int = 32
    end_id: int = 2

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "Packing needs room for a token, a window and no negative padding."
            )


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        tail = self._replace(start=self.start + size, ids=self.ids[size:])
        return self._replace(ids=self.ids[:size]), tail


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> "Window":
        self.pieces.append(piece)
        self.room -= len(piece.ids)
        return self


class Packer:
    """Online best-fit bin packing with a bounded number of `open` windows, sorted fullest first."""

    def __init__(self, config: PackingConfig) -> None:
        self.rules = config
        self.open: list[Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack the pieces, yielding each window as it is closed."""
        for piece in pieces:
            while len(piece.ids) >= self.rules.length:
                head, piece = piece.cut(self.rules.length)
                yield Window(self.rules.length).add(head)
            if len(piece.ids):
                yield from self._place(piece._replace(ids=piece.ids.copy()))

    def _place(self, piece: Piece) -> Iterator[Window]:
        if len(self.open) == self.rules.open_windows and self.open[-1].room < len(
            piece.ids
        ):
            fullest = self.open.pop(0)
            if fullest.room > self.rules.max_padding:
                head, piece = piece.cut(fullest.room)
                fullest.add(head)
            yield fullest
        best_idx = bisect_left(self.open, len(piece.ids), key=_get_remaining_capacity)
        window = (
            self.open.pop(best_idx)
            if best_idx < len(self.open)
            else Window(self.rules.length)
        )
        if window.add(piece).room:
            insort(self.open, window, key=_get_remaining_capacity)
        else:
            yield window


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    The columns are `doc_id`, `start` (token offset within the document), `length`, `ids_crc32`
    (over little-endian 32-bit ids), `doc_tokens`, `sequence_id`, `offset` (within the sequence,
    without gaps) and `ids`. Every token belongs to exactly one piece. At most one sequence per four
    partitions exceeds `max_padding`. Sequence ids are unique but not consecutive, and which
    documents share a sequence depends on the input partitioning.

    A null or empty text produces only the end token. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = shared_encoder(tokenizer_json.value)
        end_token = np.array([config.end_id], np.int32)
        for batch in split_batches_by_bytes(batches):
            encoded = numpy_lists(encoder.encode(batch["text"]))
            for document_id, ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                yield Piece(
                    document_id, 0, len(ids) + 1, np.concatenate([ids, end_token])
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(config)
        sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
        yield from _to_record_batches(
            zip(sequence_ids, packer.pack(tokenize(batches)), strict=False)
        )
        yield from _to_record_batches(
            (next(sequence_ids) if window.room <= config.max_padding else None, window)
            for window in packer.open
        )

    def merge_group(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        metadata = (table[name].to_pylist() for name in Piece._fields[:-1])
        pieces = list(map(Piece, *metadata, numpy_lists(table["ids"].combine_chunks())))
        # Count down from the top of a partition's id range to avoid colliding with its own ids.
        sequence_ids = count((group_key[0].as_py() + 1 << _COUNTER_BITS) - 1, -1)
        merged = zip(sequence_ids, merge_leftovers(pieces, config), strict=False)
        return pa.Table.from_batches(_to_record_batches(merged), _PIECES_ARROW_SCHEMA)

    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    group_id = F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE)
    packed = write_step(
        texts.mapInArrow(pack_partition, _PIECES_SCHEMA).withColumn("team", group_id)
    )
    merged = (
        packed.filter("sequence_id is null")
        .groupBy("team")
        .applyInArrow(merge_group, _PIECES_SCHEMA)
    )
    return packed.filter("sequence_id is not null").drop("team").unionByName(merged)


def merge_leftovers(pieces: list[Piece], config: PackingConfig) -> Iterator[Window]:
    """Repack pieces with best-fit decreasing, then merge the underfilled windows sequentially."""
    best_fit_packer = Packer(replace(config, open_windows=len(pieces) + 1))
    yield from best_fit_packer.pack(
        sorted(pieces, key=lambda p: (-len(p.ids), p.doc_id or 0, p.start))
    )
    yield from (
        window for window in best_fit_packer.open if window.room <= config.max_padding
    )
    underfilled = (
        window for window in best_fit_packer.open if window.room > config.max_padding
    )
    next_fit_packer = Packer(replace(config, open_windows=1))
    yield from next_fit_packer.pack(
        piece for window in underfilled for piece in window.pieces
    )
    yield from next_fit_packer.open


def build_padded_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into training sequences with `input_ids` and the piece `offsets`.

    A sequence is padded to `length` unless its own length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.flatten("pieces.ids")
    padding = F.when(F.bit_count(F.size(ids)) == 1, 0).otherwise(length - F.size(ids))
    padded = F.concat(ids, F.array_repeat(F.lit(pad_id), padding)).alias("input_ids")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded, F.col("pieces.offset").alias("offsets")
    )


def _to_record_batches(
    sequences: Iterable[tuple[int | None, Window]],
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, window in sequences:
            offset = 0
            for document_id, start, doc_tokens, ids in window.pieces:
                checksum = zlib.crc32(ids.astype("<u4"))
                yield document_id, start, len(
                    ids
                ), checksum, doc_tokens, sequence_id, offset, ids
                offset += len(ids)

    rows = iter_rows()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch, strict=True))), _PIECES_ARROW_SCHEMA
        )
