"""Document quality classifier: pooled word vectors fed to a two-layer network, calibrated by temperature scaling."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, crc32

from offerlake.llm.batches import frees_memory
from offerlake.llm.documents import select_texts, text_or_empty
from offerlake.llm.training import bounded_sample, minimize_with_adam
from offerlake.llm.word_vectors import POOLED_SIZE, WordVectors
from offerlake.session import materialize

# Minimum passing score. Set low because rejecting a good document costs more than keeping a poor one.
QUALITY_THRESHOLD = 0.3

_HIDDEN_UNITS = 32
_STEPS = 1_500
_BATCH_ROWS = 256
_INPUT_PENALTY, _WEIGHT_DECAY = 0.05, 1e-4
# Every Nth labelled row is held out from training and used to calibrate the temperature.
_CALIBRATION_INTERVAL = 5


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids as the evaluation set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


class Network:
    """Binary classifier with standardized inputs, one ReLU hidden layer and a single output logit."""

    def __init__(self, features: np.ndarray, targets: np.ndarray):
        """Train on targets in [0, 1], then calibrate (Guo et al., 2017). Predicts 0.5 if there is no training data."""
        rng = np.random.default_rng(0)
        n_features = features.shape[1]
        self._centre = np.zeros(n_features)
        self._scale = np.ones(n_features)
        self.temperature = 1.0
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
        self._layers = [
            hidden_weights,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        ]
        if len(features):
            self._centre = features.mean(axis=0)
            self._scale = features.std(axis=0) + 0.01
            is_calibration = (
                np.arange(1, len(features) + 1) % _CALIBRATION_INTERVAL == 0
            )
            self._fit(features[~is_calibration], targets[~is_calibration], rng)
            self._calibrate(features[is_calibration], targets[is_calibration])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(features)[-1] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self._layers
        inputs = (features - self._centre) / self._scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _fit(
        self, features: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        hidden_weights, _, output_weights, _ = self._layers

        def compute_gradients(_: int) -> list[np.ndarray]:
            batch_indices = rng.integers(len(features), size=_BATCH_ROWS)
            inputs, hidden, logits = self._forward(features[batch_indices])
            errors = (_sigmoid(logits) - targets[batch_indices]) / _BATCH_ROWS
            hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
            # Group lasso: penalizing the unsquared L2 norm of each input's weights suppresses noisy features.
            norms = np.linalg.norm(hidden_weights, axis=1, keepdims=True) + 1e-3
            return [
                inputs.T @ hidden_errors
                + _INPUT_PENALTY / len(features) ** 0.5 * hidden_weights / norms,
                hidden_errors.sum(axis=0),
                hidden.T @ errors + _WEIGHT_DECAY * output_weights,
                errors.sum(keepdims=True),
            ]

        minimize_with_adam(self._layers, compute_gradients, _STEPS, rate=0.01)

    def _calibrate(self, features: np.ndarray, targets: np.ndarray) -> None:
        """Pick the temperature that minimizes log loss. Platt's label smoothing keeps it stable on separable data."""
        if len(features):
            n_positive = targets.sum()
            n_negative = (1 - targets).sum()
            smoothed = targets * (n_positive + 1) / (n_positive + 2) + (1 - targets) / (
                n_negative + 2
            )
            temperatures = np.geomspace(0.1, 10, 101)
            logits = self._forward(features)[-1] / temperatures[:, None]
            self.temperature = temperatures[
                (np.logaddexp(0, logits) - smoothed * logits).sum(axis=1).argmin()
            ]


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
    ) -> "QualityModel":
        """Train the word vectors on all documents and the network on at most `max_labelled` labelled documents.

        `labels` has columns `(doc_id, quality)`, with 1 for good and 0 for poor. Rows with a null label or id are
        dropped, and multiple labels for an id are averaged. Features are derived from the text only.
        """
        vectors = WordVectors.learn(docs)
        targets = (
            labels.select("doc_id", "quality")
            .dropna()
            .groupBy("doc_id")
            .agg(avg("quality").alias("target"))
        )
        targets = bounded_sample(
            materialize(targets.join(docs.select("doc_id").distinct(), "doc_id")),
            max_labelled,
        )

        @frees_memory
        def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, features in vectors.pool(batches):
                yield batch.select(["doc_id", "target"]).append_column(
                    "features", pa.array(list(features))
                )

        labelled = select_texts(docs).join(broadcast(targets), "doc_id")
        examples = materialize(
            labelled.mapInArrow(
                featurize, "doc_id long, target double, features array<float>"
            )
        )
        # An id can have multiple texts, so apply the sample limit again after the join.
        examples = bounded_sample(examples, max_labelled).toArrow()
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, POOLED_SIZE)
        )
        return cls(vectors, Network(features, examples["target"].to_numpy()))

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that the full text is good quality. Null, empty and wordless texts score 0."""
        # Capture only these in the UDF closure: the class references modules that executors may not have.
        vectors, network = self.vectors, self.network

        @frees_memory
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for _, features in vectors.pool(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                yield pa.array(network.probabilities(features) * features.any(axis=1))

        return arrow_udf(score_batches, "double")(text_or_empty(text_column))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
