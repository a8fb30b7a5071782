import base64
import hashlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.llm.batches import Words
from marketframe.llm.bpe import SPLIT_PATTERN, BytePairCodec, TreeEncoder
from marketframe.llm.queries import (
    BYTE_VOCABULARY,
    read_table,
    token_round_trip,
    resolve_vocabulary_path,
)
from marketframe.llm.word_memo import WordTokenCache
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


@cache
def encoders() -> tuple[TreeEncoder, tiktoken.Encoding]:
    content = Path(resolve_vocabulary_path(BYTE_VOCABULARY)).read_bytes()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return TreeEncoder(content), reference


@settings(deadline=None, max_examples=300)
@given(
    st.text()
    | st.text("aeinrst", max_size=200)
    | st.text("'s-=0 \n\x1c\x85\xa0", max_size=90)
)
def test_token_ids_match_tiktoken(text):
    encoder, reference = encoders()
    (ids,) = encoder.encode_texts(pa.array([text])).to_pylist()
    assert ids == reference.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


@settings(deadline=None)
@given(st.lists(st.text("aehint", max_size=30).map(str.encode), min_size=3, max_size=3))
def test_join_is_associative(parts):
    encoder, _ = encoders()
    a, b, c = map(encoder.reduce, parts)
    expected = encoder.reduce(b"".join(parts))
    assert (
        encoder.join(encoder.join(a, b), c)
        == expected
        == encoder.join(a, encoder.join(b, c))
    )


def test_cache_eviction_does_not_change_results():
    token_cache = WordTokenCache(
        lambda words: [[len(word)] * 2 for word in words], max_bytes=200
    )
    for seed in range(20):
        text = generate_text(6, seed % 7)
        expected = [len(word) for word in text.split() for _ in range(2)]
        assert token_cache.encode(Words.split(pa.array([text, ""]))).to_pylist() == [
            expected,
            [],
        ]


def test_round_trips_edge_case_and_long_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(50_000, 1)),
        (2, "a" * 30_001),
        (3, "<|endoftext|> it's"),
    ]
    codec, (_, reference) = (
        BytePairCodec(spark, resolve_vocabulary_path(BYTE_VOCABULARY)),
        encoders(),
    )
    encoded_df = documents(spark, rows).withColumn("ids", codec.encode(F.col("text")))
    actual = encoded_df.withColumn("decoded", codec.decode(F.col("ids"))).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()

    null_ids_df = spark.createDataFrame([(None,), ([64, None, 65],)], "ids array<int>")
    decoded = null_ids_df.select(codec.decode(F.col("ids"))).collect()
    assert [row[0] for row in decoded] == [b"", b"ab"]
    assert documents(spark, []).select(codec.encode(F.col("text"))).collect() == []


def test_sample_digests_match_tiktoken(spark, sample_dir):
    def compute_digests(text):
        ids = encoders()[1].encode_ordinary(text)
        serialized_ids = " ".join(map(str, ids))
        return len(ids), *(
            hashlib.sha256(x.encode()).hexdigest() for x in (serialized_ids, text)
        )

    docs = read_table(spark, sample_dir, "documents").collect()
    expected = {(doc.doc_id, *compute_digests(doc.text)) for doc in docs}
    assert set(map(tuple, token_round_trip(spark, sample_dir).collect())) == expected
