from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marketframe.llm import classes, golay
from marketframe.llm.simhash import drop_near_duplicates, find_simhash_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    has_extra_columns,
    generate_text,
    brute_force_component_ids,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_error_patterns(num_bits: int, max_weight: int) -> np.ndarray:
    bit_sets = (
        bits
        for weight in range(max_weight + 1)
        for bits in combinations(range(num_bits), weight)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def test_segments_within_two_bits_share_a_codeword():
    # The Golay code is linear, so testing one segment per syndrome covers all segments.
    segments = np.arange(2048)
    codewords = golay.find_nearby_codewords(segments)
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    for error in generate_error_patterns(23, 2):
        neighbor_codewords = golay.find_nearby_codewords(segments ^ error)
        assert (
            (
                (codewords[:, :, None] == neighbor_codewords[:, None])
                & (codewords >= 0)[:, :, None]
            )
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(
    "fingerprint", [0, -1, 0x1234_5678_9ABC_DEF0, -0x0FED_CBA9_8765_4321]
)
def test_every_fingerprint_within_three_bits_shares_a_key(fingerprint):
    neighbors = fingerprint ^ generate_error_patterns(64, 3)
    query_keys = np.concatenate(
        [keys for _, keys in golay.generate_fuzzy_keys(np.array([fingerprint]))]
    )
    matches = [
        fingerprints[np.isin(keys, query_keys)]
        for fingerprints, keys in golay.generate_fuzzy_keys(neighbors)
    ]
    assert set(np.concatenate(matches)) == set(neighbors)


def make_near_duplicate_rows():
    base = generate_text(500, "base")
    texts = [replace_random_words(base, 1 + n % 5, n) for n in range(120)] + [
        generate_text(40, n) for n in range(20)
    ]
    texts += ["one", "ONE", "one two", "É", "é", generate_text(20_000, "long")] + [
        generate_text(9, "hot")
    ] * 150
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_components_match_brute_force(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(classes, "BLOCK_MEMBERS", 8)
    rows = make_near_duplicate_rows()
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    component_ids = brute_force_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    expected = zip(
        ids, (f"{bits:016x}" for bits in fingerprints), component_ids, strict=True
    )

    assert Counter(
        map(tuple, find_simhash_components(documents(spark, rows)).collect())
    ) == Counter(expected)
    assert 1 < len(set(component_ids[:120])) < 100


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(2000, "kept")
    rows = [
        (7, text),
        (3, text + " more"),
        (None, text),
        (None, "another without id"),
        *EDGE_CASE_ROWS,
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    texts_by_id = defaultdict(list)
    for row in deduplicated:
        texts_by_id[row.doc_id].append(row.text)
    assert {k: len(v) for k, v in texts_by_id.items()} == {
        3: 1,
        None: 2,
        9001: 1,
        9004: 1,
        9005: 2,
    }
    assert texts_by_id[9001] == [None] and has_extra_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError):
        find_simhash_components(documents(spark, []), max_distance=4)
