import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marketframe.llm import classes
from marketframe.llm.spot_signatures import (
    ChainConfig,
    fingerprint_documents,
    jaccard,
    spot_signatures,
)
from marketframe.llm.steps import write_step
from marketframe.operators.skew import salted_join
from tests.comparing import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    has_extra_columns,
    generate_text,
    brute_force_component_ids,
)

ARTICLE_ANCHORED_CHAINS = ChainConfig(
    length=2, anchors=["the", "a"], stop_words=["of"], stray_anchors=2**62
)


def split_signatures(fingerprint: str) -> set[str]:
    return {fingerprint[i : i + 16] for i in range(0, len(fingerprint), 16)}


def test_signatures_are_word_chains_following_anchors(spark):
    # The chains of the base text are: red fox, the big hen, a small egg.
    base = "red fox saw the big hen lay a small egg"
    variants = [
        "Red fox, menu menu: THE big of hen; a small egg!",
        "red fox saw the big cow lay a small egg",
        "red fox saw a big hen lay the small egg",
    ]
    df = spark.createDataFrame(
        [(base, variant) for variant in variants], "one string, other string"
    )
    signature_cols = [
        spot_signatures(F.col(name), ARTICLE_ANCHORED_CHAINS) for name in df.columns
    ]
    assert [
        similarity for (similarity,) in df.select(jaccard(*signature_cols)).collect()
    ] == [1, 2 / 4, 1 / 5]


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_class_ids_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(classes, "BLOCK_MEMBERS", 8)
    base = generate_text(150, "base")
    texts = [replace_random_words(base, 1 + n % 9, n) for n in range(70)]
    texts += [generate_text(length, "growing") for length in range(20, 400, 13)]
    texts += [generate_text(60, n) for n in range(20)] + [
        generate_text(100_000, "long")
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    result = fingerprint_documents(
        documents(spark, rows), threshold=threshold
    ).collect()

    signature_sets = [split_signatures(row.fingerprint) for row in result]

    def is_similar(i, j):
        overlap = len(signature_sets[i] & signature_sets[j])
        return (
            overlap / (len(signature_sets[i]) + len(signature_sets[j]) - overlap)
            >= threshold
        )

    assert [row.class_id for row in result] == brute_force_component_ids(
        [r.doc_id for r in result], is_similar
    )
    assert len(result) == len(rows) and has_extra_columns(result)
    class_ids = {row.doc_id: row.class_id for row in result}
    assert (class_ids[9002], class_ids[9003], class_ids[None], class_ids[9]) == (
        9001,
        9003,
        None,
        0,
    )


def test_loosely_similar_documents_avoid_all_pairs_verification(spark, monkeypatch):
    edge_counts = []

    def write_step_spy(df):
        written_df = write_step(df)
        if written_df.columns == ["node", "parent"]:
            edge_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr("marketframe.llm.spot_signatures.write_step", write_step_spy)
    # Each text has 2 unique signatures out of 31. Only the two texts edited at the same positions match.
    edit_positions = [*combinations(range(30), 2)] * 2
    rows = [
        (
            n,
            " ".join(
                f"the w{i} {f'own{n}' if i in positions else 'x'}" for i in range(30)
            ),
        )
        for n, positions in enumerate(edit_positions)
    ]
    docs = documents(spark, [(n, f"same opening {text}") for n, text in rows])
    result = fingerprint_documents(
        docs, threshold=0.85, chains=ARTICLE_ANCHORED_CHAINS
    ).collect()
    assert {row.doc_id: row.class_id for row in result} == {
        n: n % 435 for n in range(870)
    }
    assert sum(edge_counts) < 3 * len(rows)


def test_compares_text_columns_without_python_udfs(spark):
    text = generate_text(300, 1)
    rows = [
        (1, text, text),
        (2, text, replace_random_words(text, 5, 1)),
        (3, text, generate_text(300, 2)),
        (4, None, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, draft string")
    result = fingerprint_documents(docs, compare_with=["draft"])
    identical, similar, unrelated, empty = result.orderBy("doc_id").collect()
    assert identical.fingerprint == identical.draft_fingerprint
    assert identical.near_draft == empty.near_draft == 1
    assert 0.6 < similar.near_draft < 1 and unrelated.near_draft == 0
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_unselected_signature_columns_are_pruned_before_shuffle(spark):
    rows = [(1, generate_text(50, 1), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, draft string")
    result = fingerprint_documents(docs, compare_with=["draft"])

    def get_shuffled_signature_columns(df):
        exchanges = re.findall(
            r"\) Exchange\nInput .*", get_query_plan(df, "formatted")
        )
        return re.findall(r"of_(\w+)#", " ".join(exchanges))

    assert get_shuffled_signature_columns(result) == ["text", "draft"]
    assert get_shuffled_signature_columns(result.drop("draft_fingerprint")) == ["text"]


def test_verification_join_excludes_unrelated_documents(spark, monkeypatch):
    join_input_counts = []

    def salted_join_spy(pairs_df, signatures_df, *join_keys):
        join_input_counts.append(signatures_df.count())
        return salted_join(pairs_df, signatures_df, *join_keys)

    monkeypatch.setattr("marketframe.llm.spot_signatures.salted_join", salted_join_spy)
    base = generate_text(400, "base")
    near_duplicates = [
        (None, base),
        (1, replace_random_words(base, 2, 1)),
        *[(2, replace_random_words(base, 3, 2))] * 2,
    ]
    unrelated = [
        (n, f"{generate_text(20, 'header')} {generate_text(200, n)}")
        for n in range(3, 60)
    ]
    result = fingerprint_documents(
        documents(spark, [*near_duplicates, *unrelated, (60, None)])
    )
    assignments = [
        (row.doc_id, row.class_id) for row in result.orderBy("doc_id").collect()
    ]
    assert assignments == [
        (None, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        *((n, n) for n in range(3, 61)),
    ]
    assert max(join_input_counts) <= 3


@pytest.mark.parametrize(
    ("own", "linked"), [((1, 1), True), ((0, 2), True), ((1, 2), False)]
)
def test_unique_signatures_reduce_similarity(spark, own, linked):
    # Including the prefix, the texts share 8 signatures; 8 of 10 is exactly the threshold.
    shared_text = "same opening " + " ".join(f"the w{i} x" for i in range(7))
    rows = [
        (n, shared_text + "".join(f" the own{n} y{i}" for i in range(own[n])))
        for n in (0, 1)
    ]
    result = fingerprint_documents(
        documents(spark, rows), chains=ARTICLE_ANCHORED_CHAINS
    ).collect()
    assert {row.doc_id: row.class_id for row in result} == {0: 0, 1: 0 if linked else 1}


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
