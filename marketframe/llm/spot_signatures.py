"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, SIGIR 2008).

Articles and auxiliary verbs are frequent in running text and rare in menus and lists, so the words
that follow them capture a page's main content rather than its boilerplate. Everything here is built
from SQL functions; no Python runs on the executors.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.classes import aggregate_nodes, cluster_linked_nodes
from marketframe.llm.documents import (
    wrap_in_struct,
    doc_id,
    unwrap_struct,
    text_or_empty,
)
from marketframe.llm.steps import (
    hint_shuffle_hash,
    join_with_salting,
    lists_by_sorting,
    workspace,
    write_step,
)
from marketframe.operators.skew import (
    salted_join,
    repartition_for_memory,
    estimate_task_count,
)

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = """
    a an the am is are was were be been have has had do does did can will
    der die das den dem des ein eine einen ist sind war hat wird
    le la les un une du est sont ont
    el los las una es son fue
""".split()

# Other function words of the same languages, skipped when building a chain.
STOP_WORDS = """
    of and to in that it for on with as by this at from or not
    und von zu sich mit auf für im nicht als auch
    de et en que pour par dans avec qui pas sur au ou
    y se del por con no su para al lo
""".split()

# Tolerance that keeps bounds conservative under floating-point rounding.
_EPSILON = 1e-9

# Each signature that occurs in multiple sets flips one bit in one of a set's 64-bit sketches.
_SKETCH_COLUMNS = [f"sketch_{index}" for index in range(8)]


@dataclass(frozen=True)
class ChainConfig:
    """Settings for signatures: an anchor plus the next `length` content words, `distance` apart.

    The start of a text also acts as an anchor, as does one in `stray_anchors` of all other words,
    sampled by hash. Lists and text in other languages would otherwise have no signatures.
    """

    length: int = 3
    distance: int = 1
    anchors: Sequence[str] = tuple(ANCHORS)
    stop_words: Sequence[str] = tuple(STOP_WORDS)
    stray_anchors: int = 32


def fingerprint_documents(
    docs_df: DataFrame,
    compare_with: Sequence[str] = (),
    threshold: float = 0.8,
    chains: ChainConfig = ChainConfig(),
) -> DataFrame:
    """Replace `text` with its `fingerprint` and add a near-duplicate cluster ID, `class_id`.

    Documents are linked if the Jaccard similarity of their signatures is at least `threshold`, and
    each connected component is labeled with its smallest document ID. Each additional text column
    in `compare_with` is replaced by `<name>_fingerprint` and `near_<name>`, its similarity to `text`.

    All rows are preserved, including duplicates. Documents with null IDs are linked as usual but
    ignored when labeling, so `class_id` is null only if every ID in the cluster is null. Texts
    without words match only their exact duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    text_cols = ["text", *compare_with]
    signature_cols = [
        spot_signatures(text_or_empty(name), chains).alias(f"of_{name}")
        for name in text_cols
    ]
    signatures_df = wrap_in_struct(docs_df, doc_id(), *signature_cols).withColumns(
        {"row": F.col("row").dropFields(*text_cols), "node": F.xxhash64("of_text")}
    )
    signatures_df = write_step(signatures_df)
    clusters_df = _cluster_signature_sets(
        signatures_df.withColumnRenamed("of_text", "signatures"), threshold
    )

    # Compare sets before the join and format them last, so a set is never shuffled unless the caller
    # selects its fingerprint. Spark can only prune it if `row` is non-nullable.
    signatures_df = signatures_df.withColumn("row", F.struct("row.*"))
    text_signatures = F.col("of_text")
    output_cols = {"fingerprint": text_signatures, "class_id": F.col("class_id")}
    for name in compare_with:
        signatures_df = signatures_df.withColumn(
            f"near_{name}", jaccard(text_signatures, F.col(f"of_{name}"))
        )
        output_cols[f"{name}_fingerprint"] = F.col(f"of_{name}")
        output_cols[f"near_{name}"] = F.col(f"near_{name}")
    clustered_df = unwrap_struct(
        join_with_salting(signatures_df, clusters_df, "node", "doc_id"), **output_cols
    )
    fingerprint_cols = [
        "fingerprint",
        *(f"{name}_fingerprint" for name in compare_with),
    ]
    return clustered_df.withColumns(
        {name: format_fingerprint(F.col(name)) for name in fingerprint_cols}
    )


def spot_signatures(text: Column, chains: ChainConfig = ChainConfig()) -> Column:
    """Return a text's sorted, non-empty set of 64-bit signatures, ignoring case and punctuation."""
    ignored_words = ["", *sorted(set(chains.stop_words) - set(chains.anchors))]
    word_hashes = F.transform(
        F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: F.xxhash64(word)
    )
    word_hashes = F.filter(
        word_hashes, lambda word_hash: ~_is_in_word_list(word_hash, ignored_words)
    )

    def is_anchor(word_hash: Column) -> Column:
        return (word_hash % chains.stray_anchors == 0) | _is_in_word_list(
            word_hash, chains.anchors
        )

    def build_signatures(word_hashes: Column, content_hashes: Column) -> Column:
        def hash_chain(anchor: Column, start_index: Column) -> Column:
            offsets = (
                step * chains.distance - 1 for step in range(1, chains.length + 1)
            )
            return F.xxhash64(
                anchor,
                *(F.get(content_hashes, start_index + offset) for offset in offsets),
            )

        anchor_positions = F.array_compact(
            F.transform(
                word_hashes, lambda word_hash, pos: F.when(is_anchor(word_hash), pos)
            )
        )
        anchor_signatures = F.transform(
            anchor_positions,
            lambda pos, anchor_index: hash_chain(
                F.get(word_hashes, pos), pos - anchor_index
            ),
        )
        start_signature = F.when(
            F.size(word_hashes) > 0, hash_chain(F.lit(0), F.lit(0))
        ).otherwise(F.xxhash64(text))
        return F.sort_array(F.array_union(anchor_signatures, F.array(start_signature)))

    def extract_signatures(word_hashes: Column) -> Column:
        content_hashes = F.filter(word_hashes, lambda word_hash: ~is_anchor(word_hash))
        return _let(
            content_hashes,
            lambda content_hashes: build_signatures(word_hashes, content_hashes),
        )

    return _let(word_hashes, extract_signatures)


def format_fingerprint(signatures: Column) -> Column:
    """Format the signatures as one string, with 16 hexadecimal digits per signature."""
    return F.lower(
        F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), "")
    )


def jaccard(left: Column, right: Column, unshared_count: Column | int = 0) -> Column:
    """Compute the Jaccard similarity of two sets.

    `unshared_count` is the number of elements omitted from the arrays that belong to only one set.
    """
    intersection_size = F.size(F.array_intersect(left, right))
    return intersection_size / (
        F.size(left) + F.size(right) + unshared_count - intersection_size
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Map a set size to a log-scale partition, so similar sets are in the same or adjacent ones."""
    return F.floor(F.log(size) / math.log(1 / threshold + _EPSILON))


def _cluster_signature_sets(signatures_df: DataFrame, threshold: float) -> DataFrame:
    def is_candidate_pair(left: Column, right: Column) -> Column:
        """Check whether two sets could reach the threshold, using two bounds on their overlap.

        Positional bound: they share at most the signatures from the current position onward.
        Sketch bound: their symmetric difference is at least their number of unshared signatures
        plus the Hamming distance between their sketches.
        """
        total_size = left["size"] + right["size"]
        hamming_distance = sum(
            F.bit_count(left[name].bitwiseXOR(right[name])) for name in _SKETCH_COLUMNS
        )
        min_difference = left["unshared"] + right["unshared"] + hamming_distance
        suffix_sizes = (side["size"] - side["position"] for side in (left, right))
        max_overlap = F.least(*suffix_sizes, (total_size - min_difference) / 2)
        return max_overlap / (total_size - max_overlap) >= threshold

    def verify_pairs(pairs_df: DataFrame) -> DataFrame:
        pairs_df = write_step(pairs_df)
        for join_key, salt_col in (("parent", "node"), ("node", "parent")):
            lookup_df = candidates_df.select(
                "node", F.struct("shared", "unshared")
            ).toDF(join_key, f"of_{join_key}")
            pairs_df = salted_join(
                pairs_df, hint_shuffle_hash(lookup_df), join_key, salt_col
            )
        left, right = F.col("of_node"), F.col("of_parent")
        similarity = jaccard(
            left["shared"], right["shared"], left["unshared"] + right["unshared"]
        )
        return pairs_df.filter(similarity >= threshold).select("node", "parent")

    with workspace(signatures_df.sparkSession) as write_result:
        sets_df = write_step(_deduplicate_sets(signatures_df))
        with lists_by_sorting(signatures_df.sparkSession):
            candidates_df = write_step(_select_candidate_sets(sets_df, threshold))
        postings_df = write_step(_build_prefix_index(candidates_df, threshold))
        representative_order = F.col("member.position")
        return write_result(
            cluster_linked_nodes(
                aggregate_nodes(signatures_df),
                postings_df,
                is_candidate_pair,
                verify_pairs,
                representative_order,
            )
        )


def _deduplicate_sets(signatures_df: DataFrame) -> DataFrame:
    """Deduplicate sets and add `size` and `set_no`, an ID that compresses far better than a hash."""
    sets_df = signatures_df.select("node", "signatures").dropDuplicates(["node"])
    return sets_df.withColumns(
        {"size": F.size("signatures"), "set_no": F.monotonically_increasing_id()}
    )


def _select_candidate_sets(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Select sets that share enough signatures with the rest of the corpus to possibly match.

    `shared` lists those signatures in ascending frequency order. `unshared` only counts the ones
    unique to the set, since they can never be part of an intersection.
    """
    exploded_df = sets_df.select(F.explode("signatures").alias("signature"), "set_no")
    frequencies_df = write_step(
        exploded_df.groupBy("signature").count().filter("count > 1")
    )
    signatures_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "signature"))
    )["signature"]
    bit_mask = F.expr("shiftleft(1L, int(signature & 63))")
    sketch_index = F.shiftrightunsigned("signature", 6) % len(_SKETCH_COLUMNS)
    sketch_aggs = (
        F.bit_xor(F.when(sketch_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(_SKETCH_COLUMNS)
    )
    shared_df = join_with_salting(exploded_df, frequencies_df, "signature", "set_no")
    # The join spreads each set across all tasks, so map-side aggregation would only widen rows.
    return (
        repartition_for_memory(shared_df, estimate_task_count(sets_df), "set_no")
        .groupBy("set_no")
        .agg(signatures_by_frequency.alias("shared"), *sketch_aggs)
        .join(hint_shuffle_hash(sets_df.drop("signatures")), "set_no")
        .withColumn("unshared", F.col("size") - F.size("shared"))
        .filter(_is_in_prefix("unshared", threshold))
    )


def _build_prefix_index(candidates_df: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of each set's rarest signatures, bucketed by length partition.

    Prefix filtering: with signatures ordered by frequency, two similar sets must have overlapping
    prefixes. Signatures unique to one set sort first and need no posting.
    """
    prefixes_df = (
        candidates_df.select("*", F.posexplode("shared").alias("place", "signature"))
        .withColumn("position", F.col("unshared") + F.col("place"))
        .filter(_is_in_prefix("position", threshold))
    )
    base_partition = length_partition(F.col("size"), threshold)
    return prefixes_df.withColumn(
        "partition", F.explode(F.array(base_partition, base_partition + 1))
    ).select(
        F.xxhash64("signature", "partition").alias("bucket"),
        F.struct("node", "size", "position", "unshared", *_SKETCH_COLUMNS).alias(
            "member"
        ),
    )


def _is_in_prefix(position_col: str, threshold: float) -> Column:
    return F.col(position_col) <= F.col("size") * (1 - threshold + _EPSILON)


def _is_in_word_list(word_hash: Column, words: Sequence[str]) -> Column:
    return word_hash.isin(
        [F.expr(f"xxhash64(x'{word.encode().hex()}')") for word in words]
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
