import random
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData
from xxhash import xxh3_64_intdigest

from marketframe.llm import steps, substring_dedup
from marketframe.llm.passages import (
    ComparisonBatch,
    Shingles,
    build_compact_windows,
    covered,
    classify_shared_shingles,
    remove_word_spans,
)
from marketframe.llm.substring_dedup import PassageDedupConfig, drop_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    has_extra_columns,
    generate_text,
    words,
)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=40), min_size=1),
    st.integers(1, 6),
)
def test_each_shingle_run_maps_to_one_window_with_its_min_hash(texts, run_length):
    shingles = Shingles.of(pa.array([" ".join(text) for text in texts]), 2)
    windows = build_compact_windows(shingles, 0, run_length)
    result = [
        (text_index, i, min_hash)
        for text_index, min_hash, start, end in zip(*windows.values(), strict=True)
        for i in range(start, end)
    ]
    expected = []
    for text_index in range(len(texts)):
        hashes = shingles[text_index] * np.uint64(xxh3_64_intdigest(b"") | 1)
        starts = range(len(hashes) - run_length + 1)
        expected += [
            (text_index, i, hashes[i : i + run_length].min().view(np.int64))
            for i in starts
        ]
    assert result == expected


@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6)), min_size=1),
    st.integers(1, 3),
)
def test_sweep_line_finds_ranges_meeting_min_overlap_depth(intervals, min_depth):
    starts, lengths = np.array(intervals).T
    depths = Counter(
        i for start, length in intervals for i in range(start, start + length)
    )
    spans = zip(*covered(starts, starts + lengths, min_depth), strict=True)
    assert [i for span in spans for i in range(*span)] == sorted(
        i for i, depth in depths.items() if depth >= min_depth
    )


def test_span_removal_preserves_adjacent_line_break():
    assert remove_word_spans(b"a b c\nd e  f g", [1, 4], [3, 5]) == b"a\nd f g"
    assert remove_word_spans(b" a b c\n", [0, 2], [1, 3]) == b"b"


def test_repeated_passages_are_kept_only_in_first_document(spark, as_on_a_cluster):
    passage = generate_text(200, "passage")
    long_text = generate_text(60_000, "long")
    min_length_text = generate_text(50, "enough")
    short_text = generate_text(49, "short")

    def build_text(doc_id, middle=None):
        parts = [
            f"{generate_text(30, doc_id)} b{doc_id}",
            middle,
            f"a{doc_id} {generate_text(30, -doc_id)}",
        ]
        return " ".join(filter(None, parts))

    inserted = {
        1: passage,
        2: passage.title(),
        3: replace_random_words(passage, 2, 5),
        4: min_length_text,
    }
    inserted |= {
        5: min_length_text,
        6: short_text,
        7: short_text,
        8: long_text,
        9: long_text[70_000:71_000],
    }
    inserted[2] = passage.replace("a", "A")
    inserted[9] = " ".join(inserted[9].split()[1:-1])
    inserted |= {
        10: replace_random_words(passage, 40, 1),
        11: " ".join([generate_text(60, "own")] * 2),
    }
    inserted |= dict.fromkeys(range(100, 300), passage)
    rows = [(doc_id, build_text(doc_id, middle)) for doc_id, middle in inserted.items()]
    rows += [(20, "echo " * 5000), (21, "echo " * 70), (22, passage), (22, passage)]
    rows += [(None, passage), *EDGE_CASE_ROWS]
    expected_changes = {
        doc_id: build_text(doc_id) for doc_id in [2, 3, 5, 9, *range(100, 300)]
    }
    expected_changes |= {21: "", 22: ""}

    result = drop_repeated_passages(documents(spark, rows)).collect()

    expected = Counter(
        (doc_id, expected_changes.get(doc_id, text)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.text) for row in result) == expected
    min_length_row = next(row for row in result if row.doc_id == 5)
    assert (
        min_length_row.removed_words,
        [tuple(p) for p in min_length_row.passages],
    ) == (50, [(31, 81, 4)])
    assert has_extra_columns(result)


def test_finds_all_exact_matches_among_partial_copies(spark):
    rng = random.Random(2)
    source = words(600, "source")
    docs = []
    for doc_id in range(200):
        # Early documents contain only short fragments, where most min-hashes first occur.
        start = rng.randrange(560)
        length = rng.randint(8, 19 if doc_id < 90 else 40)
        docs.append([f"b{doc_id}", *source[start : start + length], f"a{doc_id}"])
    seen, expected = set(), {}
    for doc_id, tokens in enumerate(docs):
        ngrams = [tuple(tokens[i : i + 20]) for i in range(len(tokens) - 19)]
        duplicate_starts = (i for i, ngram in enumerate(ngrams) if ngram in seen)
        expected[doc_id] = {
            position for i in duplicate_starts for position in range(i, i + 20)
        }
        seen.update(ngrams)

    rows = [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(docs)]
    result = drop_repeated_passages(
        documents(spark, rows), PassageDedupConfig(min_words=20)
    ).collect()

    removed_positions = {
        r.doc_id: {i for p in r.passages for i in range(p.start, p.end)} for r in result
    }
    assert removed_positions == expected
    assert sum(map(bool, expected.values())) > 20


def test_finds_near_duplicates_without_exact_passage_match(spark):
    originals = [words(89, n) for n in range(100)]
    copies = [[*tokens[:44], "changed", *tokens[45:]] for tokens in originals]
    rows = [
        (doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(originals + copies)
    ]
    result = drop_repeated_passages(documents(spark, rows)).collect()
    assert not any(row.removed_words for row in result if row.doc_id < 100)
    assert sum(row.text == "" for row in result) >= 98


def replace_words_at(tokens: list[str], *positions: int, mark: object = "") -> str:
    return " ".join(
        f"changed{mark}" if i in positions else word for i, word in enumerate(tokens)
    )


def test_finds_source_despite_earlier_less_similar_variant(spark):
    originals = [words(89, n) for n in range(100)]
    texts = [
        replace_words_at(tokens, *positions)
        for positions in [(20, 68), (), (44,)]
        for tokens in originals
    ]
    result = drop_repeated_passages(documents(spark, list(enumerate(texts)))).collect()
    copies = [row for row in result if row.doc_id >= 200]
    assert not any(row.removed_words for row in result if row.doc_id < 100)
    assert sum(row.text == "" for row in copies) == 100
    assert all((0, 89, row.doc_id - 100) in map(tuple, row.passages) for row in copies)


def test_finds_source_among_many_variants(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_TILE", 8)
    tokens = words(89, "family")
    texts = [
        replace_words_at(tokens, 10 + n % 20, 58 + n % 19, mark=n) for n in range(60)
    ]
    texts[40], texts[59] = replace_words_at(tokens), replace_words_at(tokens, 44)
    result = drop_repeated_passages(documents(spark, list(enumerate(texts)))).collect()
    last_row = next(row for row in result if row.doc_id == 59)
    assert last_row.text == "" and (0, 89, 40) in map(tuple, last_row.passages)


def make_near_duplicate_documents(spark, num_docs: int):
    original = generate_text(400, "family")
    return documents(
        spark, [(n, replace_random_words(original, 6, n)) for n in range(num_docs)]
    )


def test_intermediate_data_size_scales_with_documents_not_pairs(spark, monkeypatch):
    original_write, sizes = steps._write, []

    def write_spy(df, path):
        written_df = original_write(df, path)
        if not {"min_hash", "source"} & set(written_df.columns):
            sizes.append(pq.read_table(urlparse(path).path).nbytes)
        return written_df

    monkeypatch.setattr(steps, "_write", write_spy)
    result = drop_repeated_passages(make_near_duplicate_documents(spark, 150)).collect()
    pairs = {
        (row.doc_id, passage.source_id) for row in result for passage in row.passages
    }
    assert len(pairs) > 2000
    # Except for the window tables, no table stores more than a few copies of the shingles.
    assert max(sizes) < 4 * 150 * 400 * 8


def test_buckets_emit_one_row_per_batch_not_per_document(spark, monkeypatch):
    original_apply = GroupedData.applyInArrow
    row_counts = []

    def apply_spy(*args):
        output_df = original_apply(*args)
        row_counts.append(output_df.count())
        return output_df

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_spy)
    monkeypatch.setattr(substring_dedup, "_BUCKET", 500)
    shingles = Shingles.of(pa.array([generate_text(404, n) for n in range(20)]), 5)
    rows = [
        (n, (n // 20 << 40) + n, shingles[n % 20].tobytes(), bytes(400))
        for n in range(40)
    ]
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, holder long, shingles binary, marks binary"
    )

    result_rows = sorted(
        substring_dedup._find_cross_batch_shingles(shingles_df).collect()
    )

    marks = [sorted(zip(row.offset, row.mark, strict=True)) for row in result_rows]
    assert marks == [list(enumerate([1 + n // 20] * 400)) for n in range(40)]
    # Each of the 33 buckets emits one row for each of the two batches.
    assert max(row_counts) == 33 * 2


def test_no_step_materializes_all_near_duplicate_pairs(spark, monkeypatch):
    original_write, row_counts = steps._write, []

    def write_spy(df, path):
        written_df = original_write(df, path)
        row_counts.append(pq.read_table(urlparse(path).path).num_rows)
        return written_df

    monkeypatch.setattr(steps, "_write", write_spy)
    monkeypatch.setattr(substring_dedup, "_COLLISIONS_IN_STEP", 100)
    docs = make_near_duplicate_documents(spark, 100)
    result = sorted(drop_repeated_passages(docs).collect())
    window_count, *downstream_counts = row_counts
    assert max(downstream_counts) <= window_count
    monkeypatch.undo()
    assert result == sorted(drop_repeated_passages(docs).collect())


def test_result_is_independent_of_batch_tile_and_bucket_sizes(spark, monkeypatch):
    docs = make_near_duplicate_documents(spark, 40)
    batch_sizes = []
    original_candidates = substring_dedup._further_candidates

    def candidates_spy(batch_df, *args):
        batch_sizes.append(batch_df.count())
        return original_candidates(batch_df, *args)

    monkeypatch.setattr(substring_dedup, "_further_candidates", candidates_spy)
    expected = sorted(drop_repeated_passages(docs).collect())
    overrides = {"_SMALLEST_WAVE": batch_sizes[0] - 1, "_WAVE_SHARE": 0, "_BUCKET": 500}
    for name, value in (overrides | {"_TILE_BLOCKS": 64, "_BLOCKS_IN_STEP": 5}).items():
        monkeypatch.setattr(substring_dedup, name, value)
    assert sorted(drop_repeated_passages(docs).collect()) == expected
    total_size, first_size, second_size = batch_sizes
    assert first_size + second_size == total_size and min(first_size, second_size) > 0


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(1, 9), max_size=30)] * 2),
        min_size=1,
        max_size=4,
    )
)
def test_batched_pairs_match_only_their_own_source(pairs):
    def find_matches(batch):
        sides = [[pair[side] for pair in batch] for side in (0, 1)]
        digests = [
            xxh3_64_intdigest(bytes([n]))
            for side in sides
            for shingles in side
            for n in shingles
        ]
        target_pair_ids, source_pair_ids = (
            np.arange(len(batch)).repeat(list(map(len, side))) for side in sides
        )
        positions = np.arange(len(digests))
        hashes = np.array(digests, np.uint64)
        target_positions, source_positions = np.split(positions, [len(target_pair_ids)])
        spans = ComparisonBatch(
            hashes,
            positions,
            target_positions,
            target_pair_ids,
            target_pair_ids,
            source_positions,
            source_pair_ids,
        ).matches(4, 0.7)
        return {
            (
                target_pair_ids[a],
                a - target_pair_ids.searchsorted(target_pair_ids[a]),
                b - a,
            )
            for a, b in spans.T
        }

    unbatched_matches = {
        (n, *match[1:])
        for n, pair in enumerate(pairs)
        for match in find_matches([pair])
    }
    assert find_matches(pairs) == unbatched_matches
    for pair_id, start, length in unbatched_matches:
        passage, source = (
            set(pairs[pair_id][0][start : start + length]),
            pairs[pair_id][1],
        )
        candidates = (
            set(source[a:b]) for b in range(len(source) + 1) for a in range(b - 3)
        )
        assert any(
            len(passage & candidate) / len(passage | candidate) >= 0.7
            for candidate in candidates
        )


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(-3, 3))))
def test_shingles_are_classified_by_occurrence_in_other_documents(occurrences):
    hashes, ids = np.array(occurrences, np.int64).reshape(-1, 2).T
    expected = []
    for shingle, doc_id in occurrences:
        other_ids = [
            other_id
            for other_shingle, other_id in occurrences
            if other_shingle == shingle and other_id != doc_id
        ]
        expected.append(
            bool(other_ids) + any(other_id < doc_id for other_id in other_ids)
        )
    assert classify_shared_shingles(hashes, ids).tolist() == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
