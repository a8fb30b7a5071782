import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from marketframe.llm.line_dedup import LineDedupConfig, drop_repeated_lines
from marketframe.llm.patience import align, find_matching_blocks
from tests.llm.corpus import EDGE_CASE_ROWS, documents, has_extra_columns, generate_text


def lines(*seeds: object) -> str:
    return "\n".join(generate_text(10, seed) if seed != "" else "" for seed in seeds)


def test_patience_diff_anchors_on_unique_elements():
    assert find_matching_blocks("xab.cd.y", "ab.cd.") == [range(1, 7)]
    assert find_matching_blocks("deabc", "abcde") == [range(2, 5)]
    assert find_matching_blocks("abXcd", "abcd") == [range(0, 2), range(3, 5)]
    assert find_matching_blocks("x..y", "z..w") == []


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_alignment_is_common_subsequence(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(
        a < c and b < d for (a, b), (c, d) in zip(matches, matches[1:], strict=False)
    )


@given(st.permutations(range(9)))
def test_alignment_of_unique_elements_is_longest_common_subsequence(permutation):
    lengths = []
    for index, value in enumerate(permutation):
        lengths.append(
            1
            + max(
                (lengths[i] for i in range(index) if permutation[i] < value), default=0
            )
        )
    assert len(align(permutation, range(9))) == max(lengths)


def test_removes_duplicate_blocks_from_later_documents(spark, as_on_a_cluster):
    long_text = lines(*(("long", n) for n in range(5000)))
    rows = [
        (1, lines("a", "b", "", "c", "d")),
        (2, lines("e", "b", "", "c", "f")),
        (3, lines("a", "b", "", "c", "d").replace("\n", " \r\n")),
        (4, lines("g") + "\nYes."),
        (5, lines("h") + "\nYes."),
        (6, long_text),
        (7, f"{lines('i')}\n{long_text}"),
        (None, lines("a")),
        *((100 + n, lines((n, 1), (n, 2), (n, 3), "licence")) for n in range(8)),
        *((200 + n, lines("hot 1", "hot 2", ("own", n))) for n in range(300)),
        *EDGE_CASE_ROWS,
    ]
    deduped_texts = {2: lines("e", "f"), 3: "", 7: lines("i")}
    deduped_texts |= {100 + n: lines((n, 1), (n, 2), (n, 3)) for n in range(1, 8)}
    deduped_texts |= {200 + n: lines(("own", n)) for n in range(1, 300)}

    actual = drop_repeated_lines(documents(spark, rows)).collect()

    expected = Counter(
        (doc_id, deduped_texts.get(doc_id, text)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.text) for row in actual) == expected
    assert {row.doc_id for row in actual if row.removed_lines} == deduped_texts.keys()
    assert [row.removed_lines for row in actual if row.doc_id == 2] == [[1, 2, 3]]
    assert has_extra_columns(actual)


def test_removed_lines_match_alignment_against_first_occurrences(spark):
    rng = random.Random(1)
    docs = [
        [generate_text(8, rng.randrange(150)) for _ in range(12)] for _ in range(60)
    ]
    first_doc_by_line, expected = {}, {}
    for doc_id, doc_lines in enumerate(docs):
        source_ids = {
            first_doc_by_line.setdefault(line, doc_id) for line in doc_lines
        } - {doc_id}
        expected[doc_id] = sorted(
            {
                i
                for source_id in source_ids
                for i, _ in align(doc_lines, docs[source_id])
            }
        )
    rows = [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in enumerate(docs)]
    actual = drop_repeated_lines(
        documents(spark, rows), LineDedupConfig(min_block_chars=1)
    ).collect()
    assert {row.doc_id: row.removed_lines for row in actual} == expected
    assert {
        line for row in actual for line in row.text.splitlines()
    } == first_doc_by_line.keys()


def test_removes_short_footer_shared_by_many_documents(spark, as_on_a_cluster):
    footer = "A made-up footer below every single page."
    rows = [(n, f"{generate_text(40, n)}\n{footer}") for n in range(3000)]
    actual = drop_repeated_lines(documents(spark, rows)).collect()
    expected = dict(rows[:1]) | {n: generate_text(40, n) for n in range(1, 3000)}
    assert {row.doc_id: row.text for row in actual} == expected


def test_removes_common_block_whose_lines_first_occur_in_different_documents(spark):
    first_line = "a made-up upper line"
    second_line = "a made-up lower line"
    rows = [
        (0, first_line),
        *(
            (n, f"{generate_text(40, n)}\n{first_line}\n{second_line}")
            for n in range(1, 200)
        ),
    ]
    actual = drop_repeated_lines(documents(spark, rows)).collect()
    expected = dict(rows[:2]) | {n: generate_text(40, n) for n in range(2, 200)}
    assert {row.doc_id: row.text for row in actual} == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
