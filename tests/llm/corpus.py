"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row node count variant identity root lines leads cut removed repeat team".split()
)

# A null ID, a null text, blank texts, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (None, "a text that has no id"),
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "one id, first text"),
    (9005, "ÄÖ 漢字 😀 \x00 under the same id"),
]


def words(num_words: int, seed: object) -> list[str]:
    """Generate random words, with stop words about as frequent as in natural text."""
    rng = random.Random(repr(seed))
    return [
        (
            rng.choice(["the", "a", "is", "of"])
            if rng.random() < 0.2
            else "".join(rng.choices("abcdefghiklmnoprstuü", k=rng.randint(4, 8)))
        )
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in random.Random(repr(seed)).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame in up to 3 partitions and add the conflicting columns."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def has_extra_columns(rows) -> bool:
    return all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def brute_force_component_ids(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the minimum ID in each index's connected component, as defined by `has_edge(i, j)`."""
    components: list[list[int]] = []
    for i in range(len(ids)):
        adjacent = [
            component
            for component in components
            if any(has_edge(i, j) for j in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [sum(adjacent, [i])]
    component_ids = {}
    for component in components:
        non_null_ids = [ids[i] for i in component if ids[i] is not None]
        component_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [component_ids[i] for i in range(len(ids))]
