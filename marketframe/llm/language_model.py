"""Document scoring with a context-mixing language model and a unigram baseline."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import (
    SLICE_BYTES,
    Words,
    as_bytes,
    sizes_to_offsets,
    map_texts,
    split_batches_by_bytes,
)
from marketframe.llm.context_mixing import TABLE_SIZE, Mixer, Predictors, EncodedTexts
from marketframe.llm.documents import doc_id, text_or_empty
from marketframe.llm.steps import write_step
from marketframe.llm.tallies import aggregate_counts
from marketframe.operators.skew import salted_join

_MAX_COMMON_WORD_LENGTH = 64
_MAX_DOUBLINGS = 5


@dataclass(frozen=True)
class LanguageModel:
    """The fitted model returned by `fit_language_model`.

    `coder` holds the predictors, in a hash table of the configured size, and the mixer.
    `vocabulary` has every `word` with its `count` and grows with the corpus; `common_words` is a
    broadcast copy of its most frequent entries.
    """

    coder: Broadcast
    vocabulary: DataFrame
    common_words: Broadcast
    texts: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    mixer_passes: int = 1,
    common_words: int = 1 << 18,
    table_doublings: int = 0,
) -> LanguageModel:
    """Fit the model on the context and word counts of all texts, including duplicate rows.

    The mixer learns online during scoring. Its initial state is the length-weighted mean of the
    states learned from the training texts. Additional `mixer_passes` resume from that mean, which
    helps on a corpus of very short texts. Counts for at most `common_words` words are broadcast and
    the rest are joined; this limit does not affect the scores.

    Contexts are hashed into a 45 MB table. Each of up to five `table_doublings` reduces hash
    collisions, which is worthwhile on a large corpus if every worker has enough memory.
    """
    if not 0 <= table_doublings <= _MAX_DOUBLINGS:
        raise ValueError(
            f"The table is broadcast, so it can double 0 to {_MAX_DOUBLINGS} times."
        )
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(text_or_empty())
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    vocabulary = write_step(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    short_words = vocabulary.filter(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
    num_words, num_distinct = vocabulary.agg(F.sum("count"), F.count("*")).first()
    num_texts = texts.count()
    return LanguageModel(
        coder=broadcast(_fit_coder(texts, TABLE_SIZE << table_doublings, mixer_passes)),
        vocabulary=vocabulary,
        common_words=broadcast(
            _select_frequent_words(short_words, common_words).toArrow().combine_chunks()
        ),
        texts=num_texts,
        tokens=(num_words or 0) + num_texts,
        distinct_tokens=num_distinct + (num_texts > 0),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the likelihood of each full text, returning one row per input row regardless of id.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token; a null
    or empty text has only the end token. `n_tokens` counts the tokens, and `n_known` counts those
    seen among the `train_tokens`. `base_score` is the log10 probability under a unigram model with
    add-one smoothing. `score` is the log10 probability under the context-mixing model, and
    `bits_per_byte` is the equivalent code length per byte, counting one extra byte per token.
    """
    text = text_or_empty()
    stat_columns = _score_with_coder(text, model.coder).alias(
        "coded"
    ), _look_up_common_words(text, model).alias("words")
    doc_stats = docs.select(doc_id(), *stat_columns).select(
        "doc_id", "coded.*", "words.*"
    )
    doc_stats = write_step(doc_stats.withColumn("row", F.monotonically_increasing_id()))

    rare_words = doc_stats.select("row", F.explode("rare_words").alias("word"))
    rare_words = salted_join(rare_words, model.vocabulary, "word", "row").groupBy("row")
    rare_words = rare_words.agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    num_known = (
        F.col("common_known")
        + F.coalesce("rare_known", F.lit(0))
        + int(model.texts > 0)
    )
    log_count_sum = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0))
    log_count_sum += F.log10(F.lit(model.texts + 1))
    log_denominator = F.log10(F.lit(model.tokens + model.distinct_tokens + 1))
    return doc_stats.join(rare_words, "row", "left").select(
        "doc_id",
        "n_tokens",
        num_known.alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (log_count_sum - F.col("n_tokens") * log_denominator).alias("base_score"),
        (-F.col("bits") * F.log10(F.lit(2))).alias("score"),
        (F.col("bits") / F.col("bytes")).alias("bits_per_byte"),
    )


def _fit_coder(
    texts: DataFrame, table_size: int, passes: int
) -> tuple[Predictors, Mixer]:
    """Count contexts in two folds, and train the mixer on each fold with the other fold's counts.

    Training on a text's own counts would make the mixer overfit to the longest contexts.
    """

    def count_contexts(table: np.ndarray, text_batch: pa.Array) -> None:
        EncodedTexts(as_bytes(text_batch)).count(table)

    is_even = F.xxhash64("text") % 2 == 0
    folds = texts.filter(is_even), texts.filter(~is_even)
    counts, mixer = [
        aggregate_counts(fold, table_size, count_contexts) for fold in folds
    ], Mixer.plain()
    for _ in range(passes):
        sums = sum(_sum_mixer_states(folds[i], counts[1 - i], mixer) for i in (0, 1))
        if total_bytes := sums[0]:
            weights, gains = np.split(sums[1:] / total_bytes, [mixer.weights.size])
            mixer = Mixer(
                weights.reshape(mixer.weights.shape), gains.reshape(mixer.gains.shape)
            )
    counts[0] += counts.pop()
    return Predictors(counts[0]), mixer


def _sum_mixer_states(texts: DataFrame, counts: np.ndarray, mixer: Mixer) -> np.ndarray:
    """Return the total text length, then length-weighted sums of the trained weights and gains."""
    predictors = texts.sparkSession.sparkContext.broadcast(Predictors(counts))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, 2 * SLICE_BYTES):
            encoded = EncodedTexts(as_bytes(batch["text"]))
            state = mixer.taught(predictors.value, encoded)
            sums = encoded.sizes.sum() * np.hstack(
                [1, state.weights.ravel(), state.gains.ravel()]
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "total": sums})

    sums = np.zeros(1 + mixer.weights.size + mixer.gains.size)
    partial_sums = texts.mapInArrow(train_partition, "place long, total double")
    for index, total in partial_sums.groupBy("place").sum("total").collect():
        sums[index] = total
    predictors.destroy()
    return sums


def _score_with_coder(text: Column, coder: Broadcast) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        (predictors, mixer), encoded = coder.value, EncodedTexts(as_bytes(texts))
        columns = [mixer.bits(predictors, encoded), encoded.sizes]
        return pa.StructArray.from_arrays(columns, ["bits", "bytes"])

    # Larger slices have more texts of similar length to process in each vectorized step.
    return map_texts(text, score_batch, "bits double, bytes long", 2 * SLICE_BYTES)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, 2 * SLICE_BYTES):
        words = Words.split(pc.ascii_lower(batch["text"]))
        counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        yield pa.record_batch(
            {"word": words.vocabulary.cast(pa.binary()), "count": counts}
        )


def _select_frequent_words(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Filter by the lowest power-of-two count threshold that keeps at most `limit` words."""
    magnitude = F.floor(F.log2("count")).alias("magnitude")
    min_magnitude, running_total = 64, 0
    for exponent, num_words in sorted(
        vocabulary.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (running_total := running_total + num_words) <= limit:
            min_magnitude = exponent
    return vocabulary.filter(magnitude >= min_magnitude)


def _look_up_common_words(text: Column, model: LanguageModel) -> Column:
    """Return each text's token count, baseline statistics for common words, and remaining words."""
    common_words = model.common_words

    def look_up_batch(texts: pa.Array) -> pa.Array:
        words = Words.split(pc.ascii_lower(texts))
        lookup_table = common_words.value
        vocabulary = words.vocabulary.cast(pa.binary())
        indices = pc.index_in(vocabulary, lookup_table["word"].cast(pa.binary()))
        log_counts = np.log10(
            lookup_table["count"].take(indices).fill_null(0).to_numpy() + 1
        )[words.codes]
        text_indices = words.owners()
        num_words = np.diff(words.bounds)
        is_rare = log_counts == 0
        num_rare = np.bincount(text_indices[is_rare], minlength=len(texts))
        rare_words = vocabulary.take(words.codes[is_rare])
        columns = {
            "n_tokens": num_words + 1,
            "common_known": num_words - num_rare,
            "common_logs": np.bincount(text_indices, log_counts, len(texts)).astype(
                float
            ),
            "rare_words": pa.ListArray.from_arrays(
                sizes_to_offsets(num_rare), rare_words
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    schema = (
        "n_tokens long, common_known long, common_logs double, rare_words array<binary>"
    )
    return map_texts(text, look_up_batch, schema)
