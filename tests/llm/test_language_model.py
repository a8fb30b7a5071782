import math
import pickle
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.llm import context_mixing
from marketframe.llm.context_mixing import TABLE_SIZE, Mixer, Predictors, EncodedTexts
from marketframe.llm.language_model import fit_language_model, score_documents
from marketframe.llm.queries import language_model_scores
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words

VOCABULARY = words(300, "vocabulary")


def generate_sentence(length: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=length))


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def bits():
    counts = np.zeros(TABLE_SIZE, np.int32)
    EncodedTexts([generate_sentence(200, seed).encode() for seed in range(100)]).count(
        counts
    )
    predictors = Predictors(counts)
    mixer = Mixer.trained(
        predictors, EncodedTexts([generate_sentence(2000, -1).encode()])
    )
    return lambda *texts: mixer.bits(
        predictors, EncodedTexts([text.encode() for text in texts])
    )


def test_in_distribution_text_costs_fewer_bits_than_reversed_text(bits):
    text = generate_sentence(300, 1000)
    original_bits, reversed_bits = bits(text, text[::-1])
    assert original_bits / 300 < 1.25 * math.log2(300)
    assert reversed_bits > 3 * original_bits


def test_code_length_is_bounded_below_by_entropy(bits):
    probs = np.array(list(Counter(VOCABULARY).values())) / len(VOCABULARY)
    assert (
        bits(generate_sentence(5000, 2000))[0] / 5000
        > -(probs * np.log2(probs)).sum() - 0.1
    )


def test_mixer_adapts_within_but_not_across_texts(bits):
    unseen_text = generate_text(3000, "strange")
    short_text = generate_sentence(7, 1)
    prefix_bits, full_bits, short_bits = bits(
        unseen_text[: len(unseen_text) // 10], unseen_text, short_text
    )
    assert full_bits < 9.9 * prefix_bits
    assert short_bits == pytest.approx(bits(short_text)[0], abs=1e-3)


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=300) | st.text("aZ \t\r\n\0é", max_size=300).map(str.encode)
    )
)
def test_encoded_texts_preserve_all_word_bytes(texts):
    encoded = EncodedTexts(texts)
    decoded_bytes = encoded.windows[encoded.codes].astype(np.uint8)
    for text, start, size in zip(texts, encoded.starts, encoded.sizes, strict=True):
        assert decoded_bytes[start:].tobytes()[:size] == b" ".join(
            [*text.lower().split(), b"\n"]
        )


@pytest.mark.parametrize("length", [0, 118, 119, 126, 127, 70_000])
def test_counts_each_nibble_once_per_predictor_and_ignores_padding(length):
    encoded = EncodedTexts([b"x" * length, b"\0" * length])
    counts = np.zeros(TABLE_SIZE, np.int32)
    encoded.count(counts)
    assert counts.sum() == 2 * len(context_mixing.PREDICTORS) * encoded.sizes.sum()


def test_window_cache_collisions_do_not_change_scores(bits, monkeypatch):
    texts = generate_sentence(20_000, 1), generate_text(500, "strange"), ""
    expected = bits(*texts)
    monkeypatch.setattr(context_mixing, "_MEMO_BITS", 2)
    assert np.array_equal(bits(*texts), expected)


def test_pickle_round_trip_preserves_model_scores():
    encoded = EncodedTexts([generate_sentence(500, 1).encode(), b""])
    counts = np.zeros(TABLE_SIZE, np.int32)
    encoded.count(counts)
    predictors = Predictors(counts)
    mixer = Mixer.trained(predictors, encoded)
    restored_predictors, restored_mixer = pickle.loads(
        pickle.dumps((predictors, mixer))
    )
    assert np.array_equal(
        restored_mixer.bits(restored_predictors, encoded),
        mixer.bits(predictors, encoded),
    )


def test_baseline_matches_reference_unigram_model(spark, as_on_a_cluster):
    train_rows = [
        *((n, generate_sentence(n, n)) for n in range(60)),
        (60, "X" * 100),
        *EDGE_CASE_ROWS,
    ]
    rows = [
        *train_rows,
        (70, "unknown WORDS " + "x" * 100),
        (71, generate_sentence(30_000, 0)),
    ]
    model = fit_language_model(documents(spark, train_rows), common_words=100)
    actual = score_documents(documents(spark, rows), model).collect()

    counts = Counter(token for _, text in train_rows for token in tokens(text))

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        denominator = counts.total() + len(counts) + 1
        score = sum(math.log10((count + 1) / denominator) for count in token_counts)
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            round(score, 4),
        )

    assert Counter((*row[:4], round(row.base_score, 4)) for row in actual) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in actual)
    blank_scores = [row.score for row in actual if row.doc_id in (9001, 9002, 9003)]
    assert blank_scores == pytest.approx([blank_scores[0]] * 3)


def test_larger_count_table_improves_scores_on_large_vocabulary(spark):
    docs_df = documents(spark, [(n, generate_text(2000, n)) for n in range(30)])
    models = (
        fit_language_model(docs_df, table_doublings=doublings) for doublings in (0, 2)
    )
    small_score, large_score = (
        sum(row.score for row in score_documents(docs_df, m).collect()) for m in models
    )
    assert small_score < large_score < 0
    with pytest.raises(ValueError, match="broadcast"):
        fit_language_model(docs_df, table_doublings=6)


@pytest.mark.parametrize("count, length", [(6, 3000), (1500, 30)])
def test_mixer_trains_on_all_texts_regardless_of_length(spark, count, length):
    docs_df = documents(
        spark, [(n, generate_sentence(length + n % 7, n)) for n in range(count)]
    )
    _, mixer = fit_language_model(docs_df).coder.value

    rows = docs_df.selectExpr("text", "pmod(xxhash64(text), 2) as half").collect()
    folds = [
        EncodedTexts([row.text.encode() for row in rows if row.half == fold])
        for fold in (0, 1)
    ]
    fold_mixers = []
    for mixer_fold, predictor_fold in (folds, folds[::-1]):
        counts = np.zeros(TABLE_SIZE, np.int32)
        predictor_fold.count(counts)
        fold_mixers.append(Mixer.trained(Predictors(counts), mixer_fold))
    sizes = [fold.sizes.sum() for fold in folds]
    assert np.allclose(
        mixer.weights, np.average([m.weights for m in fold_mixers], 0, sizes), atol=1e-5
    )
    assert np.allclose(
        mixer.gains, np.average([m.gains for m in fold_mixers], 0, sizes), atol=1e-5
    )
    assert not np.allclose(mixer.gains, 1)


def test_model_fit_on_empty_input_scores_eight_bits_per_byte(spark):
    model = fit_language_model(documents(spark, []))
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert row[1:5] == (3, 0, 0, 0.0) and row.bits_per_byte == pytest.approx(
        8, abs=1e-3
    )
    assert score_documents(documents(spark, []), model).collect() == []


def test_held_out_sample_documents_compress_well(spark, sample_dir):
    actual = language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in actual
    )
    assert {row.train_tokens for row in actual} == {
        sum(r.n_tokens for r in actual if not r.held_out)
    }
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 2.5
