"""Document quality classifier using attention-based multiple-instance learning over passages.

A label applies to a whole document but is often caused by one part of it. Each document is therefore
modelled as a bag of passages, and the network learns both passage representations and their weights.
Scores depend only on the text. Executors encode the passages and score the documents; the small
network is trained on the driver with a bounded sample.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlab.llm import arrays
from meterlab.llm.attention import AttentionNetwork, TrainingConfig, Weights
from meterlab.llm.batches import Columns, measure_texts
from meterlab.llm.passages import N_FEATURES, encode_passages
from meterlab.llm.texts import doc_id, select_ids_and_texts
from meterlab.sources import storage
from meterlab.sources.scratch import temporary_tables

_SCORE_SCHEMA = "score double, n_passages int, key_passage int"


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model that predicts the probability that a document has label 1."""

    network: AttentionNetwork

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_documents: int = 20_000,
        max_passages: int = 150_000,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on documents joined on ``doc_id`` to ``labels``, where ``label_col`` is 0 or 1.

        Samples the first ``max_documents`` labelled ids in hash order, as long as their full texts
        fit within ``max_passages`` in total; any single text over that budget is skipped.
        Null labels and ids are ignored, multiple labels for an id are averaged, and duplicate
        documents each count. With no training data, the model scores everything 0.5.
        """
        typed_labels = labels.select(
            doc_id().alias("doc_id"), F.col(label_col).cast("double").alias("label")
        )
        mean_labels = (
            typed_labels.dropna().groupBy("doc_id").agg(F.avg("label").alias("label"))
        )
        keyed_labels = mean_labels.withColumn(
            "draw", F.xxhash64(F.lit(config.seed), "doc_id")
        )
        sample = keyed_labels.orderBy("draw").limit(max_documents)
        texts = (
            select_ids_and_texts(docs)
            .join(F.broadcast(sample), "doc_id")
            .drop("doc_id")
        )
        with temporary_tables(docs.sparkSession) as materialize:
            encoded = materialize(
                measure_texts(texts, _encode, "n_passages long, features binary")
            )
            bags = _sample_within_budget(encoded, max_passages).toArrow()

        bags = bags.sort_by([("draw", "ascending"), ("features", "ascending")])
        features, offsets = arrays.from_binary(bags["features"], np.float16)
        instances = features.reshape(-1, N_FEATURES)
        targets = bags["label"].to_numpy()
        return cls(
            AttentionNetwork.fit(instances, offsets // N_FEATURES, targets, config)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        centre, scale, *layers = map(np.array, storage.read_json(spark, path))
        return cls(AttentionNetwork(centre, scale, Weights(*layers)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        params = [self.network.centre, self.network.spread, *self.network.weights]
        storage.create_json(spark, path, [param.tolist() for param in params])

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row on all its passages, with no truncation and no shuffle.

        Returns ``doc_id``, ``score`` in [0, 1], ``n_passages`` and ``key_passage``, the index of the
        first passage with the highest attention. A null or empty text is scored as one empty
        passage. Identical texts get the same score, ids pass through, and empty input returns no rows.
        """
        return measure_texts(
            select_ids_and_texts(docs), self._score_texts, _SCORE_SCHEMA
        )

    def _score_texts(self, texts: pa.Array) -> Columns:
        features, offsets = encode_passages(texts)
        result = self.network.apply(features, offsets)
        attention_order = np.lexsort((-result.attention, arrays.owners(offsets)))
        return {
            "score": result.chances,
            "n_passages": np.diff(offsets),
            "key_passage": attention_order[offsets[:-1]] - offsets[:-1],
        }


def _encode(texts: pa.Array) -> Columns:
    features, offsets = encode_passages(texts)
    serialized = arrays.to_binary(features.astype(np.float16), offsets)
    return {"n_passages": np.diff(offsets), "features": serialized}


def _sample_within_budget(bags: DataFrame, max_passages: int) -> DataFrame:
    bags = bags.filter(F.col("n_passages") <= max_passages)
    running_total = F.sum("n_passages").over(Window.orderBy("draw")).alias("so_far")
    within_budget = bags.select("draw", running_total).filter(
        F.col("so_far") <= max_passages
    )
    return bags.filter(
        F.col("draw") <= F.lit(within_budget.agg(F.max("draw")).first()[0])
    )
