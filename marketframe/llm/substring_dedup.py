"""Exact and near-duplicate substring deduplication across documents, using compact windows.

Based on Peng, Wang and Deng (SIGMOD 2023). For each of several hash functions, a Cartesian tree
groups a document's subsequences into windows that share a min-hash. Each window is paired with the
first document that has the same min-hash, so the cost is linear however often a passage repeats.
Where windows from enough hash functions overlap in both documents, their shingles are compared.

When three or more windows share a min-hash (high-frequency windows), the first document may contain
only part of the passage. The shingle runs in these windows are therefore also matched by content
hash, so that no exact duplicate is missed. High-frequency windows that remain unmatched, although
most of their shingles occur in earlier documents, are compared with every earlier document that has
their min-hash. This prevents a weaker match from masking a closer one.

A cluster of near duplicates produces far more pairs than documents, and any pair may remove more
words. To avoid a row and a copy of the shingles per pair, pairs are shuffled as arrays and compared
in tiles, each of which receives a document only once. Large candidate sets are verified in several
rounds. Array sizes and computation still grow with the number of pairs.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.batches import (
    SLICE_BYTES,
    as_bytes,
    sizes_to_offsets,
    numpy_lists,
    split_batches_by_bytes,
    get_text_slices,
)
from marketframe.llm.documents import (
    DOCUMENT_KEY,
    wrap_in_struct,
    doc_id,
    select_keyed_texts,
    unwrap_struct,
    variant,
)
from marketframe.llm.passages import (
    SEEN_EARLIER,
    ComparisonBatch,
    Shingles,
    build_compact_windows,
    covered,
    find_distinct_overlaps,
    may_extend_cuts,
    get_covered_positions,
    compute_run_hashes,
    hash_for_partitioning,
    classify_shared_shingles,
    expand_intervals,
    remove_word_spans,
)
from marketframe.llm.steps import (
    hint_shuffle_hash,
    join_with_salting,
    workspace,
    write_step,
)
from marketframe.operators.skew import salted_join, repartition_for_parallelism
from marketframe.session import shuffle_partitions

_SOURCE_KEY = ["source_id", "source_variant"]
_BLOCK_KEY = [*DOCUMENT_KEY, "block"]
_SPAN_KEY = [*DOCUMENT_KEY, "start", "end"]
_WINDOW_COLUMNS = ["start", "end", "min_hash", "count"]

# Shingles per block. Fetching by block avoids shuffling long documents in full.
_BLOCK_SIZE = 128

# Approximate windows per tile side. Windows sharing a min-hash are compared one tile at a time.
_TILE = 1024

# Approximate shingles per lookup bucket, regardless of corpus size.
_BUCKET = 1 << 19

# Bit layout of a `holder` id, from low to high: row index, batch index, partition id.
_ROW_BITS = 24
_BATCH_BITS = 16

# Approximate number of blocks requested per tile and per vectorized comparison batch.
_TILE_BLOCKS = 1 << 14
_BLOCKS_IN_STEP = 256

# Maximum collisions per shared window in a round, so its files stay proportional to the corpus.
_WAVE_SHARE = 2

# Query windows needed to add a verification round. Each has up to one tile's worth of sources.
_SMALLEST_WAVE = 1 << 14

# Approximate number of collisions converted to candidate pairs per chunk.
_COLLISIONS_IN_STEP = 1 << 17

# Offset between rows on a shared axis: global position = row index * stride + position in row.
_POSITION_STRIDE = 1 << 32

_PASSAGES_TYPE = "array<struct<start: int, end: int, source_id: long>>"
_PASSAGE_ARROW_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "source_id": pa.int64()}
)
_INT_LIST_ARROW_TYPE = pa.list_(pa.int32())
_PAIRS_TYPE = (
    "array<struct<doc_id: long, variant: int, source_id: long, source_variant: int, "
    "starts: array<int>, ends: array<int>, own_blocks: array<int>, blocks: array<int>>>"
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """A duplicate passage has at least `min_words` and shingle Jaccard `similarity` to its source.

    It becomes a candidate if its min-hash matches the source's under `agreeing` of the
    `hash_functions`. With the defaults, candidate recall is 99% for the shortest and least similar
    passages, and higher for the rest.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hash_functions: int = 5
    agreeing: int = 2

    def __post_init__(self) -> None:
        if self.run < 1 or not 1 <= self.agreeing <= self.hash_functions:
            raise ValueError(
                "A passage must hold a shingle, and some of the functions must agree."
            )

    @property
    def run(self) -> int:
        """The run length: the number of shingles in the shortest passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        """A lower bound on shared shingles in a passage's best run, wherever differences occur."""
        return max(math.floor(self.run * self.similarity / (2 - self.similarity)), 1)


def drop_repeated_passages(
    docs: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return all rows with deduplicated `text`, a `removed_words` count and the removed `passages`.

    Each passage has a `start` and an exclusive `end`, as word offsets in the original text, and the
    `source_id` of a document with a smaller id that also contains it. Passages from different
    sources may overlap. Words are split on ASCII whitespace and compared after ASCII lowercasing.

    A full duplicate becomes an empty string. Null texts, short texts and repetition within a single
    text are left as is. Rows with a null id are excluded from matching and returned unchanged. Rows
    with the same id are not deduplicated against each other.
    """
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as write_result:
        windows = _find_shared_windows(texts, rules)
        collisions = write_step(_find_minhash_collisions(windows))
        matches = _verify_candidates(
            texts, _build_candidate_pairs(collisions, rules), rules, windows
        )
        additional = _find_additional_collisions(
            texts, windows.filter("count > 2"), matches, rules
        )
        num_rounds = _num_verification_rounds(additional, windows)
        for round_idx in range(num_rounds):
            in_round = F.pmod(F.xxhash64("doc_id"), F.lit(num_rounds)) == round_idx
            candidates = _further_candidates(
                additional.filter(in_round), collisions.filter(in_round), rules
            )
            matches = matches.union(_verify_candidates(texts, candidates, rules))
        passages = F.flatten(F.collect_set("passages")).alias("passages")
        matches = write_result(matches.groupBy(*DOCUMENT_KEY).agg(passages))

    joined = wrap_in_struct(docs, doc_id(), variant()).join(
        hint_shuffle_hash(matches), DOCUMENT_KEY, "left"
    )
    text_to_clean = F.when(F.col("passages").isNotNull(), F.col("row.text")).otherwise(
        ""
    )
    return unwrap_struct(
        joined.withColumn("cut", _remove_passages(text_to_clean, F.col("passages"))),
        text=F.coalesce(F.col("cut.text").cast("string"), "row.text"),
        removed_words=F.col("cut.removed_words"),
        passages=F.col("cut.passages"),
    )


def _find_shared_windows(texts: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return the compact windows whose min-hash occurs in another document, with its `count`."""

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles = Shingles.of(batch["text"], rules.shingle_words)
            for hash_idx in range(rules.hash_functions):
                window_cols = build_compact_windows(shingles, hash_idx, rules.run)
                doc_rows = window_cols.pop("text")
                keys = {name: batch[name].take(doc_rows) for name in DOCUMENT_KEY}
                function_col = {"function": np.full(len(doc_rows), hash_idx, np.int32)}
                yield pa.record_batch(keys | function_col | window_cols)

    schema = "doc_id long, variant int, function int, min_hash long, start int, end int"
    with workspace(texts.sparkSession) as write_result:
        windows = write_step(texts.mapInArrow(build_windows, schema))
        counts = write_step(_shared_keys(windows, "min_hash"))
        return write_result(join_with_salting(windows, counts, "min_hash", "doc_id"))


def _shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return keys shared by several document ids, with their `count` and lowest id, `source_id`."""
    key_stats = rows.groupBy(key).agg(
        F.count("*").alias("count"),
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
    )
    return key_stats.filter("source_id < last_id").drop("last_id")


def _find_minhash_collisions(windows: DataFrame) -> DataFrame:
    """Pair each later window with a single `source`: the first window with the same min-hash."""
    first_window = F.min(F.struct(*_SPAN_KEY)).alias("source")
    sources = write_step(
        windows.filter("doc_id = source_id")
        .groupBy("min_hash", "count")
        .agg(first_window)
    )
    later_windows = windows.filter("doc_id > source_id").drop("count")
    joined = join_with_salting(later_windows, sources, "min_hash", "doc_id")
    return joined.select(*_SPAN_KEY, F.array("source").alias("source"))


def _build_candidate_pairs(
    collisions: DataFrame,
    rules: PassageDedupConfig,
    supporting: DataFrame | None = None,
) -> DataFrame:
    """Build lists of candidate `pairs` keyed by `family`, the later document's lowest source id.

    `asked` is the number of blocks they request. The `supporting` collisions extend the ranges of
    existing pairs but never create new pairs.
    """

    def build_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, "doc_id"):
            sources = batch["source"].flatten()
            windows = batch.drop_columns("source")
            rows = np.arange(len(batch), dtype=np.int32).repeat(
                batch["source"].value_lengths()
            )
            num_chunks = len(rows) // _COLLISIONS_IN_STEP + 1
            doc_ids = batch["doc_id"].to_numpy()[rows]
            source_ids = sources.field("doc_id").to_numpy()
            unique_ids, starts = np.unique(doc_ids, return_index=True)
            families, chunk_ids = (
                np.minimum.reduceat(source_ids, starts),
                hash_for_partitioning(source_ids) % num_chunks,
            )
            for indices in (
                np.flatnonzero(chunk_ids == chunk_id)
                for chunk_id in np.unique(chunk_ids)
            ):
                if len(
                    pairs := _build_pair_ranges(
                        windows.take(rows[indices]), sources.take(indices), rules
                    )
                ):
                    yield group_by_family(
                        pairs, families[unique_ids.searchsorted(pairs.field("doc_id"))]
                    )

    def group_by_family(pairs: pa.StructArray, families: np.ndarray) -> pa.RecordBatch:
        block_counts = np.add(
            *(pairs.field(name).value_lengths() for name in ("own_blocks", "blocks"))
        )
        block_counts = np.bincount(
            np.unique(families, return_inverse=True)[1], block_counts
        ).astype(np.int64)
        grouped = _collect_lists_by_key("family", families, {"pairs": pairs})
        return grouped.append_column("asked", pa.array(block_counts))

    combined = collisions.withColumn("makes_pair", F.lit(True))
    if supporting is not None:
        combined = combined.unionByName(
            supporting.withColumn("makes_pair", F.lit(False))
        )
    sorted_collisions = repartition_for_parallelism(
        combined, *DOCUMENT_KEY
    ).sortWithinPartitions("doc_id")
    return sorted_collisions.mapInArrow(
        build_pairs, f"family long, pairs {_PAIRS_TYPE}, asked long"
    )


def _build_pair_ranges(
    windows: pa.RecordBatch, sources: pa.StructArray, rules: PassageDedupConfig
) -> pa.Array:
    """Return sorted pairs with the later document's ranges and both sides' blocks to compare."""

    def find_candidate_ranges(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find runs in enough windows, padded by one run since the passage may extend further."""
        starts, ends = covered(starts, ends, rules.agreeing)
        return covered(
            starts - np.minimum(starts % _POSITION_STRIDE, rules.run),
            ends + 2 * rules.run,
        )

    doc_cols = windows.select(_SPAN_KEY).columns
    source_cols = sources.flatten()
    keys = [column.to_numpy() for column in doc_cols[:2] + source_cols[:2]]
    spans = [column.to_numpy() for column in doc_cols[2:] + source_cols[2:]]
    first_rows, pair_ids = _factorize(*keys)
    distinct_rows = (
        _factorize(pair_ids, *spans)[0] if rules.agreeing > 1 else slice(None)
    )
    positions = [
        pair_ids[distinct_rows] * _POSITION_STRIDE + bounds[distinct_rows]
        for bounds in spans
    ]
    doc_ranges = find_candidate_ranges(*positions[:2])
    source_ranges = find_candidate_ranges(*positions[2:])
    blocks = (
        get_covered_positions(low // _BLOCK_SIZE, -(-high // _BLOCK_SIZE))
        for low, high in (doc_ranges, source_ranges)
    )
    list_cols = [_to_row_positions(bounds, len(first_rows)) for bounds in doc_ranges]
    list_cols += [
        _to_row_positions(block_ids, len(first_rows), _POSITION_STRIDE // _BLOCK_SIZE)
        for block_ids in blocks
    ]

    is_candidate = np.bincount(pair_ids, windows["makes_pair"].to_numpy(False)) > 0
    is_candidate &= np.all(
        [column.value_lengths().to_numpy() for column in list_cols], axis=0
    )
    names = [*DOCUMENT_KEY, *_SOURCE_KEY, "starts", "ends", "own_blocks", "blocks"]
    return pa.StructArray.from_arrays(
        [key[first_rows] for key in keys] + list_cols, names
    ).filter(is_candidate)


def _factorize(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a row index per distinct value combination, in sorted order, and each row's code."""
    order = np.lexsort(columns[::-1])
    is_group_start = np.arange(len(order)) == 0
    for values in (column[order] for column in columns):
        is_group_start[1:] |= values[1:] != values[:-1]
    codes = np.empty_like(order)
    codes[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], codes


def _to_global_positions(lists: pa.Array) -> np.ndarray:
    """Flatten per-row position lists into global positions by adding each row's offset."""
    row_offsets = np.arange(len(lists)) * _POSITION_STRIDE
    return lists.flatten().to_numpy() + row_offsets.repeat(
        lists.value_lengths().fill_null(0)
    )


def _to_row_positions(
    places: np.ndarray, rows: int, stride: int = _POSITION_STRIDE
) -> pa.Array:
    """Convert sorted global positions back to a list of positions per row."""
    bounds = places.searchsorted(np.arange(rows + 1) * stride)
    return pa.ListArray.from_arrays(bounds, (places % stride).astype(np.int32))


def _group_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Return each pair group (`team`) with its `pairs` and the blocks both sides need (`wanted`).

    The pairs of a `family` are partitioned into a grid of tiles by later document and source, and
    small tiles share a group. A group requests each block once, however many of its pairs need it.
    """
    family_stats = candidates.groupBy("family")
    family_stats = write_step(
        family_stats.agg(F.count("*").alias("count"), F.sum("asked").alias("asked"))
    )
    num_groups = (family_stats.agg(F.sum("asked")).first()[0] or 0) // _TILE_BLOCKS
    num_groups += 2 * candidates.sparkSession.sparkContext.defaultParallelism

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, sizes = batch["pairs"].flatten(), batch["pairs"].value_lengths()
            tile_ids, grid_sizes = (
                batch[name].to_numpy().repeat(sizes) for name in ("family", "side")
            )
            for id_field in ("doc_id", "source_id"):
                tile_ids = (
                    hash_for_partitioning(tile_ids)
                    + hash_for_partitioning(pairs.field(id_field).to_numpy())
                    % grid_sizes
                )
            yield _collect_lists_by_key(
                "team", hash_for_partitioning(tile_ids) % num_groups, {"pairs": pairs}
            )

    def merge_group(group: pa.Table) -> pa.Table:
        pairs = group["pairs"].combine_chunks().flatten()
        sides = []
        for key, name in ((DOCUMENT_KEY, "own_blocks"), (_SOURCE_KEY, "blocks")):
            rows, blocks = np.divmod(
                _to_global_positions(pairs.field(name)), _POSITION_STRIDE
            )
            sides.append(
                [*(pairs.field(field).to_numpy()[rows] for field in key), blocks]
            )
        ids, variants, blocks = map(np.concatenate, zip(*sides, strict=True))
        requests = pa.StructArray.from_arrays(
            [ids, variants, blocks.astype(np.int32)], _BLOCK_KEY
        )
        list_cols = {
            "pairs": pairs,
            "wanted": requests.take(_factorize(ids, variants, blocks)[0]),
        }
        list_cols = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_cols.items()
        }
        return pa.table({"team": group["team"][:1]} | list_cols)

    with_stats = join_with_salting(
        candidates.drop("asked"), family_stats, "family", "pairs.doc_id"
    )
    with_stats = with_stats.withColumn(
        "side", F.ceil(F.sqrt(F.col("asked") / _TILE_BLOCKS))
    )
    schema = f"team long, pairs {_PAIRS_TYPE}"
    assigned = repartition_for_parallelism(
        with_stats.mapInArrow(assign_groups, schema), "team"
    )
    schema += ", wanted array<struct<doc_id: long, variant: int, block: int>>"
    return assigned.groupBy("team").applyInArrow(merge_group, schema)


def _extract_shingles_and_hashes(
    texts: DataFrame,
    pair_groups: DataFrame,
    windows: DataFrame | None,
    rules: PassageDedupConfig,
) -> DataFrame:
    """Extract requested shingle blocks and the run hashes of high-frequency windows in one pass."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles = Shingles.of(batch["text"], rules.shingle_words)
            contents, starts, run_hashes = [], [], []
            requests = zip(
                numpy_lists(batch["blocks"]), numpy_lists(batch["crowded"]), strict=True
            )
            for row, (blocks, intervals) in enumerate(requests):
                hashes = shingles[row]
                contents.append(
                    [
                        hashes[offset : offset + _BLOCK_SIZE].tobytes()
                        for offset in blocks * _BLOCK_SIZE
                    ]
                )
                starts.append(
                    get_covered_positions(intervals[0::2], intervals[1::2]).astype(
                        np.int32
                    )
                )
                run_hashes.append(
                    compute_run_hashes(hashes, rules.run)[starts[-1]].view(np.int64)
                )
            yield pa.record_batch(
                {name: batch[name] for name in [*DOCUMENT_KEY, "blocks"]}
                | {
                    "contents": pa.array(contents, pa.list_(pa.binary())),
                    "starts": pa.array(starts, _INT_LIST_ARROW_TYPE),
                    "runs": pa.array(run_hashes, pa.list_(pa.int64())),
                }
            )

    requests = pair_groups.select(F.inline("wanted")).withColumn(
        "interval", F.lit(None).cast("array<int>")
    )
    if windows is not None:
        # These hash functions agree on an exact run's source unless one window is high-frequency.
        frequent_windows = windows.filter(
            (F.col("count") > 2) & (F.col("function") < rules.agreeing)
        )
        frequent_windows = frequent_windows.select(
            *DOCUMENT_KEY, F.array("start", "end").alias("interval")
        )
        requests = requests.unionByName(frequent_windows, allowMissingColumns=True)
    requests = requests.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("block").alias("blocks"),
        F.flatten(F.collect_set("interval")).alias("crowded"),
    )
    schema = (
        "doc_id long, variant int, blocks array<int>, contents array<binary>, "
        "starts array<int>, runs array<long>"
    )
    return texts.join(hint_shuffle_hash(write_step(requests)), DOCUMENT_KEY).mapInArrow(
        extract, schema
    )


def _find_exact_match_passages(
    shingle_data: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return `passages` per document and source, matching each run hash to its first document."""

    def merge_runs(starts: pa.Array, source_ids: pa.Array) -> pa.Array:
        positions = _to_global_positions(starts)
        return _intervals_to_passages(
            *covered(positions, positions + rules.min_words), source_ids
        )

    runs = shingle_data.select(*DOCUMENT_KEY, F.inline(F.arrays_zip("starts", "runs")))
    runs = runs.toDF(*DOCUMENT_KEY, "start", "run")
    shared_runs = join_with_salting(
        runs, write_step(_shared_keys(runs, "run")), "run", "doc_id"
    )
    duplicates = shared_runs.filter("doc_id > source_id").groupBy(
        *DOCUMENT_KEY, "source_id"
    )
    passages = F.arrow_udf(merge_runs, _PASSAGES_TYPE)("starts", "source_id").alias(
        "passages"
    )
    return duplicates.agg(F.collect_set("start").alias("starts")).select(
        *DOCUMENT_KEY, passages
    )


def _intervals_to_passages(
    starts: np.ndarray, ends: np.ndarray, source_ids: pa.Array
) -> pa.Array:
    """Convert sorted global word intervals to a passage list per row, with that row's source id."""
    fields = [
        (positions % _POSITION_STRIDE).astype(np.int32) for positions in (starts, ends)
    ]
    passages = pa.StructArray.from_arrays(
        [*fields, source_ids.take(starts // _POSITION_STRIDE)], type=_PASSAGE_ARROW_TYPE
    )
    return pa.ListArray.from_arrays(
        _to_row_positions(starts, len(source_ids)).offsets, passages
    )


def _find_additional_collisions(
    texts: DataFrame,
    frequent_windows: DataFrame,
    matches: DataFrame,
    rules: PassageDedupConfig,
) -> DataFrame:
    """Pair high-frequency windows that may contain more duplicates with similar earlier windows."""
    with workspace(frequent_windows.sparkSession) as write_result:
        return write_result(
            _match_windows_in_tiles(
                _build_window_signatures(texts, frequent_windows, matches, rules), rules
            )
        )


def _unresolved_windows(
    frequent_windows: DataFrame, matches: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return each high-frequency min-hash's windows, up to the last not yet within a passage."""
    word_end = F.col("end") + (rules.min_words - 1)
    is_covered = F.exists(
        "passages", lambda p: (p.start <= F.col("start")) & (p.end >= word_end)
    )
    later_windows = frequent_windows.filter("doc_id > source_id").join(
        hint_shuffle_hash(matches), DOCUMENT_KEY, "left"
    )
    uncovered = later_windows.filter(~F.coalesce(is_covered, F.lit(False))).groupBy(
        "min_hash", "count"
    )
    unresolved_hashes = write_step(uncovered.agg(F.max("doc_id").alias("last_id")))
    joined = join_with_salting(
        frequent_windows.drop("count"), unresolved_hashes, "min_hash", "doc_id"
    )
    return joined.filter("doc_id <= last_id")


def _build_document_shingles(
    texts: DataFrame, windows: DataFrame, matches: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return each document's surrogate key (`holder`), matched spans and window `shingles`.

    `marks` flags the shingles shared with other documents in the same batch.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(split_batches_by_bytes(batches)):
            shingles = Shingles.of(batch["text"], rules.shingle_words)
            contents = [
                shingles[row][positions]
                for row, positions in enumerate(_covered_positions(batch, rules))
            ]
            sizes = list(map(len, contents))
            flags = classify_shared_shingles(
                np.concatenate(contents), batch["doc_id"].to_numpy().repeat(sizes)
            )
            columns = {
                "shingles": contents,
                "marks": np.split(flags, sizes_to_offsets(sizes)[1:-1]),
            }
            batch = batch.drop_columns("text")
            for name, column in columns.items():
                batch = batch.append_column(
                    name, pa.array([values.tobytes() for values in column])
                )
            row_ids = (batch_idx << _ROW_BITS) + np.arange(len(batch))
            yield batch.append_column("holder", pa.array(row_ids))

    sorted_windows = F.sort_array(F.collect_set(F.struct(*_WINDOW_COLUMNS))).alias(
        "windows"
    )
    doc_windows = (
        windows.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY).agg(sorted_windows)
    )
    doc_windows = doc_windows.select(
        *DOCUMENT_KEY, *(f"windows.{name}" for name in _WINDOW_COLUMNS)
    )
    schema = (
        "doc_id long, variant int, start array<int>, end array<int>, min_hash array<long>, "
        "count array<long>, cut_starts array<int>, cut_ends array<int>, "
        "shingles binary, marks binary, holder long"
    )
    matched_spans = matches.select(*DOCUMENT_KEY, "passages.start", "passages.end")
    matched_spans = matched_spans.toDF(*DOCUMENT_KEY, "cut_starts", "cut_ends")
    joined = texts.join(hint_shuffle_hash(doc_windows), DOCUMENT_KEY).join(
        hint_shuffle_hash(matched_spans), DOCUMENT_KEY, "left"
    )
    partition_prefix = F.shiftleft(
        F.spark_partition_id().cast("long"), _BATCH_BITS + _ROW_BITS
    )
    return joined.mapInArrow(extract, schema).withColumn(
        "holder", partition_prefix + F.col("holder")
    )


def _covered_positions(
    batch: pa.RecordBatch, rules: PassageDedupConfig
) -> list[np.ndarray]:
    """Return, per row, the positions covered by the runs in its windows from `start` to `end`."""
    positions = get_covered_positions(
        _to_global_positions(batch["start"]),
        _to_global_positions(batch["end"]) + rules.run - 1,
    )
    return numpy_lists(_to_row_positions(positions, len(batch)))


def _find_cross_batch_shingles(doc_shingles: DataFrame) -> DataFrame:
    """Return, per `holder`, the `offset` and `mark` of each shingle also found in another batch.

    Only the first document with a shingle in each batch emits it, so common phrases do not skew the
    buckets. A document has shingles in nearly every bucket, so results are shuffled back per batch.
    """
    num_buckets = (
        doc_shingles.agg(F.sum(F.length("marks"))).first()[0] or 0
    ) // _BUCKET + 1

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = as_bytes(batch["marks"])
            bounds = sizes_to_offsets(map(len, flags))
            first_seen = np.flatnonzero(
                np.frombuffer(b"".join(flags), np.uint8) != SEEN_EARLIER
            )
            hashes = np.frombuffer(b"".join(as_bytes(batch["shingles"])), np.int64)[
                first_seen
            ]
            doc_rows = np.arange(len(batch)).repeat(np.diff(bounds))[first_seen]
            columns = {
                name: batch[name].to_numpy()[doc_rows] for name in ("doc_id", "holder")
            }
            columns |= {
                "offset": (first_seen - bounds[doc_rows]).astype(np.int32),
                "shingle": hashes,
            }
            yield _collect_lists_by_key("bucket", hashes % num_buckets, columns)

    def classify_bucket(bucket: pa.Table) -> pa.Table:
        doc_ids, row_ids, offsets, hashes = _flatten_list_columns(
            bucket, "doc_id", "holder", "offset", "shingle"
        )
        flags = classify_shared_shingles(hashes, doc_ids).view(np.int8)
        shared = np.flatnonzero(flags)
        columns = {
            "holder": row_ids[shared],
            "offset": offsets[shared],
            "mark": flags[shared],
        }
        return pa.table(
            _collect_lists_by_key("batch", row_ids[shared] >> _ROW_BITS, columns)
        )

    def group_by_document(batch: pa.Table) -> pa.Table:
        row_ids, offsets, flags = _flatten_list_columns(
            batch, "holder", "offset", "mark"
        )
        return pa.table(
            _collect_lists_by_key("holder", row_ids, {"offset": offsets, "mark": flags})
        )

    schema = (
        "bucket long, doc_id array<long>, holder array<long>, offset array<int>, "
        "shingle array<long>"
    )
    bucketed = doc_shingles.select("doc_id", "holder", "shingles", "marks").mapInArrow(
        assign_buckets, schema
    )
    schema = "batch long, holder array<long>, offset array<int>, mark array<byte>"
    flagged = bucketed.groupBy("bucket").applyInArrow(classify_bucket, schema)
    schema = "holder long, offset array<int>, mark array<byte>"
    return flagged.groupBy("batch").applyInArrow(group_by_document, schema)


def _flatten_list_columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].combine_chunks().flatten().to_numpy() for name in names]


def _collect_lists_by_key(
    key_name: str, keys: np.ndarray, columns: dict[str, np.ndarray | pa.Array]
) -> pa.RecordBatch:
    """Return one row per distinct key, with each column's values collected into a list."""
    order = np.argsort(keys)
    unique_keys, sizes = np.unique(keys[order], return_counts=True)
    bounds = sizes_to_offsets(sizes)
    list_cols = [
        pa.ListArray.from_arrays(bounds, column.take(order))
        for column in columns.values()
    ]
    return pa.record_batch([unique_keys, *list_cols], [key_name, *columns])


def _build_window_signatures(
    texts: DataFrame,
    frequent_windows: DataFrame,
    matches: DataFrame,
    rules: PassageDedupConfig,
) -> DataFrame:
    """Return the unresolved windows that share enough shingles with other documents for a passage.

    `content` holds a window's shingle hashes, with those unique to its document set to zero. `asks`
    flags query windows: those that overlap earlier documents enough for more words to be removed.
    This takes linear time and avoids pairwise comparison of documents that share a common phrase.
    """
    min_shared = rules.least_shared

    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Windows overlap, so their contents are many times larger than the input shingles.
            for row_slice in get_text_slices(batch["shingles"], SLICE_BYTES // 8):
                yield build_batch_signatures(batch[row_slice])

    def build_batch_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = np.stack(
            [
                _to_global_positions(batch["start"]),
                _to_global_positions(batch["end"]) + rules.run - 1,
            ]
        )
        positions = get_covered_positions(*spans)
        hashes = np.frombuffer(b"".join(as_bytes(batch["shingles"])), np.uint64)
        flags = np.frombuffer(bytearray().join(as_bytes(batch["marks"])), np.uint8)
        rows, offsets = np.divmod(
            _to_global_positions(batch["offset"]), _POSITION_STRIDE
        )
        flags[positions.searchsorted(rows * _POSITION_STRIDE) + offsets] = batch[
            "mark"
        ].flatten()
        shared = np.flatnonzero(flags)
        seen_earlier = np.flatnonzero(flags == SEEN_EARLIER)

        low, high = positions[shared].searchsorted(spans)
        eligible = np.flatnonzero(high - low >= min_shared)
        masked_hashes = np.where(flags, hashes, 0).tobytes()
        byte_ranges = 8 * np.stack(
            [shared[low[eligible]], shared[high[eligible] - 1] + 1], axis=1
        )
        starts, ends = covered(
            _to_global_positions(batch["cut_starts"]),
            _to_global_positions(batch["cut_ends"]),
        )
        matched_spans = starts, ends - rules.shingle_words + 1
        return pa.record_batch(
            {
                name: batch[name].take(spans[0, eligible] // _POSITION_STRIDE)
                for name in DOCUMENT_KEY
            }
            | {name: batch[name].flatten().take(eligible) for name in _WINDOW_COLUMNS}
            | {
                "content": pa.array(
                    [masked_hashes[a:b] for a, b in byte_ranges.tolist()], pa.binary()
                ),
                "asks": may_extend_cuts(
                    spans[:, eligible],
                    positions[seen_earlier],
                    matched_spans,
                    rules.run,
                    min_shared,
                ),
            }
        )

    schema = (
        "doc_id long, variant int, start int, end int, min_hash long, count long, "
        "content binary, asks boolean"
    )
    with workspace(texts.sparkSession) as write_result:
        unresolved = _unresolved_windows(frequent_windows, matches, rules)
        doc_shingles = write_step(
            _build_document_shingles(texts, unresolved, matches, rules)
        )
        flagged = doc_shingles.join(
            hint_shuffle_hash(write_step(_find_cross_batch_shingles(doc_shingles))),
            "holder",
            "left",
        )
        return write_result(flagged.mapInArrow(build_signatures, schema))


def _match_windows_in_tiles(windows: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Match each query window to earlier `source` windows with its min-hash and enough overlap."""

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, "tile"):
            tile_ids, doc_ids, is_query, is_source = (
                batch[name].to_numpy(False) for name in match_cols
            )
            contents, matched_queries, matched_sources, num_buffered = (
                _decode_hashes(batch["content"]),
                [],
                [],
                0,
            )
            for low, high in pairwise(
                [0, *np.flatnonzero(np.diff(tile_ids)) + 1, len(tile_ids)]
            ):
                query_rows, source_rows = (
                    low + np.flatnonzero(mask[low:high])
                    for mask in (is_query, is_source)
                )
                if len(query_rows) and len(source_rows):
                    num_earlier = doc_ids[source_rows].searchsorted(doc_ids[query_rows])
                    sides = (
                        [contents[row] for row in side.tolist()]
                        for side in (query_rows, source_rows)
                    )
                    overlaps = find_distinct_overlaps(
                        *sides, num_earlier, rules.least_shared
                    )
                    for row, sources in zip(query_rows, overlaps, strict=True):
                        if len(sources):
                            matched_queries.append(row)
                            matched_sources.append(source_rows[sources])
                            num_buffered += len(sources)
                if num_buffered > _TILE**2 // 16 or (
                    num_buffered and high == len(tile_ids)
                ):
                    spans = batch.select(_SPAN_KEY)
                    sources = spans.take(
                        np.concatenate(matched_sources)
                    ).to_struct_array()
                    sources = pa.ListArray.from_arrays(
                        sizes_to_offsets(map(len, matched_sources)), sources
                    )
                    yield spans.take(matched_queries).append_column("source", sources)
                    matched_queries = []
                    matched_sources = []
                    num_buffered = 0

    match_cols = "tile", "doc_id", "asks", "offers"
    single_tile = windows.filter(F.col("count") <= _TILE).withColumnRenamed(
        "min_hash", "tile"
    )
    single_tile = single_tile.drop("count").withColumn("offers", F.lit(True))
    tiles = single_tile.unionByName(
        _assign_windows_to_tiles(windows.filter(F.col("count") > _TILE))
    )
    schema = (
        "doc_id long, variant int, start int, end int, "
        "source array<struct<doc_id: long, variant: int, start: int, end: int>>"
    )
    sorted_tiles = repartition_for_parallelism(tiles, "tile").sortWithinPartitions(
        "tile", *_SPAN_KEY
    )
    return sorted_tiles.mapInArrow(match_tiles, schema)


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that rows with the same key stay in one batch."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        keys = batch[key].to_numpy()
        if last_key_start := int(keys.searchsorted(keys[-1])):
            yield batch[:last_key_start]
        remainder = [batch[last_key_start:]]
    yield from remainder


def _assign_windows_to_tiles(windows: DataFrame) -> DataFrame:
    """Co-locate each query window in a `tile` with the first source for each distinct content."""

    def replicate_across_tiles(
        side: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        side = salted_join(side, grid_sizes, "min_hash", "doc_id")
        side = side.withColumn(
            hash_axis, F.pmod(F.xxhash64(*_SPAN_KEY), F.col(hash_axis))
        )
        return side.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
        )

    queries = windows.filter("asks").drop("count")
    sources = windows.groupBy("min_hash", "content").agg(
        F.min(F.struct(*_SPAN_KEY)).alias("first")
    )
    sources = write_step(
        sources.select("min_hash", "content", "first.*", F.lit(False).alias("asks"))
    )
    sides = {"across": F.col("asks"), "down": ~F.col("asks")}
    tile_counts = (
        F.ceil(F.count_if(side) / _TILE).alias(name) for name, side in sides.items()
    )
    grid_sizes = queries.unionByName(sources).groupBy("min_hash").agg(*tile_counts)
    grid_sizes = write_step(grid_sizes.filter("across > 0"))
    tiles = replicate_across_tiles(queries, "across", "down").unionByName(
        replicate_across_tiles(sources, "down", "across")
    )
    tile_id = F.xxhash64("min_hash", *sides).alias("tile")
    return tiles.select(
        tile_id, *_SPAN_KEY, "content", "asks", sides["down"].alias("offers")
    )


def _num_verification_rounds(further: DataFrame, windows: DataFrame) -> int:
    num_queries, num_collisions = further.agg(
        F.count("*"), F.sum(F.size("source.start"))
    ).first()
    rounds_by_size = (num_collisions or 0) / max(_WAVE_SHARE * windows.count(), 1)
    return math.ceil(min(rounds_by_size, num_queries / _SMALLEST_WAVE))


def _further_candidates(
    further: DataFrame, first: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Build candidate pairs from `further` collisions, extending their ranges with `first` ones."""
    first = first.join(
        hint_shuffle_hash(further.select(*DOCUMENT_KEY).distinct()),
        DOCUMENT_KEY,
        "left_semi",
    )
    # These pairs are known to share most of a run, so one matching hash function is enough.
    return _build_candidate_pairs(further, replace(rules, agreeing=1), first)


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    rules: PassageDedupConfig,
    windows: DataFrame | None = None,
) -> DataFrame:
    """Return each document's `passages` from verified candidates and exact matches in `windows`."""
    with workspace(texts.sparkSession) as write_result:
        pair_groups = write_step(_group_candidate_pairs(write_step(candidates)))
        shingle_data = write_step(
            _extract_shingles_and_hashes(texts, pair_groups, windows, rules)
        )
        matches = _compare_pair_groups(pair_groups, shingle_data, rules)
        if windows is not None:
            matches = matches.union(
                write_step(_find_exact_match_passages(shingle_data, rules))
            )
        passages = F.flatten(F.collect_list("passages")).alias("passages")
        matches = matches.groupBy(*DOCUMENT_KEY).agg(passages)
        return write_result(
            matches.withColumn("passages", _merge_passages_by_source(F.col("passages")))
        )


def _compare_pair_groups(
    pair_groups: DataFrame, shingle_data: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return the matching `passages` per pair group and document."""
    blocks = shingle_data.select(
        *DOCUMENT_KEY, F.inline(F.arrays_zip("blocks", "contents"))
    )
    # Each group requests a block at most once, so no block becomes a hot key.
    requests = hint_shuffle_hash(
        pair_groups.select(F.col("team").alias("for_team"), F.inline("wanted"))
    )
    requested_blocks = blocks.toDF(*_BLOCK_KEY, "content").join(requests, _BLOCK_KEY)
    # Comparison costs far more than the shuffle, so partitions must not be coalesced by size.
    num_partitions = min(
        max(pair_groups.count(), 1), shuffle_partitions(pair_groups.sparkSession)
    )
    requested_blocks = requested_blocks.repartition(num_partitions, "for_team").groupBy(
        "for_team"
    )
    cogrouped = (
        pair_groups.drop("wanted")
        .repartition(num_partitions, "team")
        .groupBy("team")
        .cogroup(requested_blocks)
    )
    schema = f"doc_id long, variant int, passages {_PASSAGES_TYPE}"
    return cogrouped.applyInArrow(
        lambda group, group_blocks: _compare_pair_group(group, group_blocks, rules),
        schema,
    )


def _compare_pair_group(
    team: pa.Table, blocks: pa.Table, rules: PassageDedupConfig
) -> pa.Table:
    """Compare one group's pairs using their requested blocks and return `passages` per document."""
    pairs = pa.Table.from_struct_array(team["pairs"].combine_chunks().flatten())
    doc_index = {}

    def get_document_offsets(rows: pa.Table, key: list[str]) -> np.ndarray:
        keys = zip(*(rows[name].to_numpy().tolist() for name in key), strict=True)
        return _POSITION_STRIDE * np.fromiter(
            (doc_index.setdefault(doc_key, len(doc_index)) for doc_key in keys), int
        )

    def explode_column(name: str) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(
            _to_global_positions(pairs[name].combine_chunks()), _POSITION_STRIDE
        )

    block_starts = (
        get_document_offsets(blocks, DOCUMENT_KEY)
        + blocks["block"].to_numpy() * _BLOCK_SIZE
    )
    block_starts, rows = np.unique(block_starts, return_index=True)
    contents = as_bytes(blocks["content"].take(rows).combine_chunks())
    hashes = np.frombuffer(b"".join(contents), np.uint64)
    positions = expand_intervals(
        block_starts, block_starts + np.fromiter(map(len, contents), int) // 8
    )[0]

    (doc_pairs, starts), (_, ends) = explode_column("starts"), explode_column("ends")
    doc_offsets = get_document_offsets(pairs, DOCUMENT_KEY)
    doc_spans = positions.searchsorted(doc_offsets[doc_pairs] + [starts, ends])
    source_pairs, source_blocks = explode_column("blocks")
    starts = (
        get_document_offsets(pairs, _SOURCE_KEY)[source_pairs]
        + source_blocks * _BLOCK_SIZE
    )
    source_spans = positions.searchsorted([starts, starts + _BLOCK_SIZE])

    matches = [np.empty((2, 0), np.int64)]
    for pair_range in pairwise(
        [*np.unique(source_pairs[::_BLOCKS_IN_STEP]), len(pairs)]
    ):
        doc_slice, source_slice = (
            slice(*side.searchsorted(pair_range)) for side in (doc_pairs, source_pairs)
        )
        doc_shingle_idx, doc_span_ids = expand_intervals(*doc_spans[:, doc_slice])
        source_shingle_idx, source_span_ids = expand_intervals(
            *source_spans[:, source_slice]
        )
        doc_pair_ids = doc_pairs[doc_slice][doc_span_ids]
        source_pair_ids = source_pairs[source_slice][source_span_ids]
        comparisons = ComparisonBatch(
            hashes,
            positions,
            doc_shingle_idx,
            doc_span_ids,
            doc_pair_ids,
            source_shingle_idx,
            source_pair_ids,
        )
        low, high = comparisons.matches(rules.run, rules.similarity)
        starts = (
            doc_pair_ids[low] * _POSITION_STRIDE
            + positions[doc_shingle_idx[low]] % _POSITION_STRIDE
        )
        matches.append([starts, starts + (high - low) + (rules.shingle_words - 1)])
    passages = _intervals_to_passages(
        *covered(*np.hstack(matches)), pairs["source_id"].combine_chunks()
    )
    rows = np.arange(len(pairs)).repeat(passages.value_lengths())
    passages = _collect_lists_by_key(
        "document", doc_offsets[rows], {"passages": passages.flatten()}
    )["passages"]
    rows = rows[np.unique(doc_offsets[rows], return_index=True)[1]]
    return pairs.select(DOCUMENT_KEY).take(rows).append_column("passages", passages)


def _merge_passages_by_source(passages: Column) -> Column:
    """Merge a document's adjacent or overlapping passages that have the same source."""

    def merge(passage_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_merge_overlapping_passages, _iter_passage_tuples(passage_lists)),
            pa.list_(_PASSAGE_ARROW_TYPE),
        )

    return F.arrow_udf(merge, _PASSAGES_TYPE)(passages)


def _iter_passage_tuples(passages: pa.Array) -> Iterator[list[tuple[int, int, int]]]:
    fields = [field.to_numpy() for field in passages.flatten().flatten()]
    for low, high in pairwise(
        sizes_to_offsets(passages.value_lengths().fill_null(0).to_numpy()).tolist()
    ):
        yield list(zip(*(field[low:high].tolist() for field in fields), strict=True))


def _decode_hashes(contents: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(content, np.uint64) for content in as_bytes(contents)]


def _remove_passages(text: Column, passages: Column) -> Column:
    """Return the cleaned text (null if no passages), removed word count and merged passages."""
    fields = {
        "text": pa.binary(),
        "removed_words": pa.int32(),
        "passages": pa.list_(_PASSAGE_ARROW_TYPE),
    }

    def remove_from_text(text: bytes, passages: list[tuple[int, int, int]]) -> tuple:
        if not passages:
            return None, 0, []
        merged = _merge_overlapping_passages(passages)
        starts, ends = covered(*np.array(merged).T[:2])
        return remove_word_spans(text, starts, ends), int((ends - starts).sum()), merged

    def remove_from_batch(texts: pa.Array, passages: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, as_bytes(texts), _iter_passage_tuples(passages)),
            pa.struct(fields),
        )

    return_type = f"text binary, removed_words int, passages {_PASSAGES_TYPE}"
    return F.arrow_udf(remove_from_batch, return_type)(text, passages)


def _merge_overlapping_passages(
    passages: Iterable[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Merge adjacent or overlapping passages from the same source and return them sorted."""
    by_source = defaultdict(list)
    for start, end, source_id in sorted(passages):
        merged = by_source[source_id]
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end), source_id
        else:
            merged.append((start, end, source_id))
    return sorted(passage for merged in by_source.values() for passage in merged)
