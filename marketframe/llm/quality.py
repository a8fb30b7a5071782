"""Document quality classifier: a calibrated network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import sizes_to_offsets, map_texts
from marketframe.llm.documents import doc_id, text_or_empty
from marketframe.llm.network import Network, fit_network
from marketframe.llm.random_indexing import (
    POOLED_PARTS,
    build_context_vectors,
    pool_text_features,
)


@dataclass(frozen=True)
class QualityModel:
    """The model returned by `fit_quality_model`. It takes 17 MB regardless of corpus size."""

    contexts: Broadcast
    centre: np.ndarray
    scale: np.ndarray
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is high quality. Null is scored as empty."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            features = (
                pool_text_features(texts, self.contexts.value) - self.centre
            ) / self.scale
            return pa.array(self.network.probabilities(features))

        return map_texts(text, predict_batch, "double")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 16_384
) -> QualityModel:
    """Fit word vectors on all texts and train the network on `labels` (`doc_id`, `quality`).

    Training uses at most `max_examples` labelled documents, sampled by a hash of their ids. Scores
    depend only on the text. Labels other than 0 and 1, or with null or unknown ids, are ignored.
    Duplicate ids yield one example, with the mean of their labels and one of their texts. With no
    labels, every text scores 0.5.
    """
    contexts = docs.sparkSession.sparkContext.broadcast(build_context_vectors(docs))

    def extract_features(texts: pa.Array) -> pa.Array:
        rows = pool_text_features(texts, contexts.value).astype(np.float32)
        return pa.array(list(rows), pa.list_(pa.float32()))

    valid_labels = labels.select(doc_id(), F.col("quality").cast("double")).filter(
        "quality in (0, 1)"
    )
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    matched_targets = targets.join(
        docs.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    sampled_targets = matched_targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = docs.select(doc_id(), text_or_empty()).join(
        F.broadcast(sampled_targets), "doc_id"
    )
    examples = (
        labelled.withColumn(
            "features", map_texts(F.col("text"), extract_features, "array<float>")
        )
        .groupBy("doc_id", "target")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, sum(POOLED_PARTS))
    )
    mean, scale = fit_feature_scaler(features)
    network = fit_network((features - mean) / scale, examples["target"].to_numpy())
    return QualityModel(contexts, mean, scale, network)


def filter_high_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the unchanged rows whose text scores at least `threshold`. Only the text is scored."""
    return docs.filter(model.score(text_or_empty()) >= threshold)


def fit_feature_scaler(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a mean for each feature and a shared scale for each feature group.

    Scaling a vector's dimensions independently would amplify its noise to the level of its signal.
    """
    if not len(features):
        return np.zeros(features.shape[1]), np.ones(features.shape[1])
    variances = features.var(axis=0, dtype=float)
    group_stds = np.sqrt(
        np.add.reduceat(variances, sizes_to_offsets(POOLED_PARTS)[:-1])
    )
    scales = group_stds / np.sqrt(np.sqrt(POOLED_PARTS))
    return features.mean(axis=0, dtype=float), np.repeat(
        np.maximum(scales, 1e-3), POOLED_PARTS
    )
