import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketframe.llm.packing import (
    Packer,
    PackingConfig,
    Piece,
    merge_leftovers,
    pack_documents,
    build_padded_sequences,
)
from marketframe.llm.queries import PACKING_VOCABULARY, resolve_vocabulary_path
from marketframe.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def pieces(sizes):
    return [
        Piece(doc_id, 0, size, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def contents(windows):
    return [
        [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
        for window in windows
    ]


def test_best_fit_emits_fullest_window_when_piece_does_not_fit():
    packer = Packer(PackingConfig(length=10, open_windows=2, max_padding=2))
    assert contents(packer.pack(pieces([6, 7, 2, 5]))) == [[(1, 7), (2, 2)]]
    assert contents(packer.open) == [[(0, 6)], [(3, 5)]]


def test_underfilled_window_is_filled_before_being_emitted():
    packer = Packer(PackingConfig(length=10, open_windows=1, max_padding=2))
    assert contents(packer.pack(pieces([6, 17]))) == [[(1, 10)], [(0, 6), (1, 4)]]
    assert contents(packer.open) == [[(1, 3)]]


@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 4))
def test_every_token_is_packed_once_with_bounded_padding(
    sizes, max_open_windows, max_padding
):
    packer = Packer(config := PackingConfig(32, max_open_windows, max_padding))
    packed = list(packer.pack(pieces(sizes)))
    assert len(packer.open) <= max_open_windows
    packed += merge_leftovers(
        [piece for window in packer.open for piece in window.pieces], config
    )

    packed_pieces = [piece for window in packed for piece in window.pieces]
    assert all(piece.ids[0] == piece.start for piece in packed_pieces)
    tokens = sorted(
        (piece.doc_id, token) for piece in packed_pieces for token in piece.ids
    )
    assert tokens == [
        (doc_id, token) for doc_id, size in enumerate(sizes) for token in range(size)
    ]
    assert sum(not 0 <= window.room <= max_padding for window in packed) <= 1


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(vocabulary):
    reference = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    encoder = TextEncoder(reference.to_str())

    @settings(deadline=None)
    @given(st.text() | st.text("aAΣİé's1. \n\x1c\xa0"))
    def assert_matches_reference(text):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).to_pylist() == [expected]

    assert_matches_reference()


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    rows = [(n, generate_text(1 + n * 7 % 90, n)) for n in range(300)]
    rows += [(300, generate_text(20_000, 0)), *EDGE_CASE_ROWS]
    path = resolve_vocabulary_path(PACKING_VOCABULARY)
    config = PackingConfig(256, 4, 3)
    packed_df = pack_documents(documents(spark, rows), path, config)
    actual = packed_df.collect()
    padded_by_id = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, 256, -1).collect()
    }

    reference = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    assert expected == Counter(
        (row.doc_id, row.doc_tokens, *token)
        for row in actual
        for token in enumerate(row.ids, row.start)
    )

    sequences = defaultdict(list)
    for row in sorted(actual, key=lambda row: row.offset):
        assert (row.offset, row.length) == (
            len(sequences[row.sequence_id]),
            len(row.ids),
        )
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4"))
        sequences[row.sequence_id] += row.ids
    assert sum(not 253 <= len(ids) <= 256 for ids in sequences.values()) <= 1
    for sequence_id, ids in sequences.items():
        padding = 0 if len(ids).bit_count() == 1 else 256 - len(ids)
        assert padded_by_id[sequence_id].input_ids == ids + [-1] * padding


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_vocabulary_path(PACKING_VOCABULARY)
        ).collect()
        == []
    )
