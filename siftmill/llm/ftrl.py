"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Each shard of the examples is trained online from the same state, and the per-shard updates are
averaged after every epoch (iterative parameter mixing).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit, pmod

from siftmill.llm.arrays import from_list_array


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with elastic net regularisation.

    The per-weight learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    ``l1`` keeps weights with little evidence at exactly zero; ``l2`` shrinks all weights.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    shards: int = 4

    def fit(
        self, examples: DataFrame, num_features: int, num_classes: int
    ) -> np.ndarray:
        """Train the model and return weights of shape ``(num_features, num_classes)``.

        Each example has a zero-based ``label``, distinct ``features`` with their ``values``, and a
        random ``draw`` that determines its shard and its order within that shard.
        """
        sharded = examples.withColumn("shard", pmod("draw", lit(self.shards)))
        state = np.zeros((2, num_features, num_classes), np.float32)
        for _ in range(self.epochs):
            self._run_epoch(sharded, state)
        return self.weights(*state)

    def weights(self, grad_sum: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sum and the sum of squared gradients."""
        soft_thresholded = grad_sum.clip(-self.l1, self.l1) - grad_sum
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def _run_epoch(self, sharded: DataFrame, state: np.ndarray) -> None:
        shape = state.shape
        nonzero = np.flatnonzero(state)
        broadcast_state = sharded.sparkSession.sparkContext.broadcast(
            (nonzero, state.ravel()[nonzero])
        )

        def train_shard(shard: pa.Table) -> pa.Table:
            indices, initial_values = broadcast_state.value
            local_state = np.zeros(np.prod(shape), np.float32)
            local_state[indices] = initial_values
            self._learn(
                shard.sort_by([("draw", "ascending")]), *local_state.reshape(shape)
            )
            local_state[indices] -= initial_values
            changed = np.flatnonzero(local_state)
            return pa.table({"cell": changed, "change": local_state[changed]})

        deltas = sharded.groupBy("shard").applyInArrow(
            train_shard, "cell bigint, change float"
        )
        mean_deltas = (
            deltas.groupBy("cell").agg(avg("change").alias("change")).toArrow()
        )
        broadcast_state.destroy()
        state.ravel()[mean_deltas["cell"].to_numpy()] += mean_deltas[
            "change"
        ].to_numpy()

    def _learn(
        self, examples: pa.Table, grad_sum: np.ndarray, grad_sq_sum: np.ndarray
    ) -> None:
        features, offsets = from_list_array(examples["features"])
        values, _ = from_list_array(examples["values"])
        for label, (start, end) in zip(
            examples["label"].to_numpy(), pairwise(offsets), strict=True
        ):
            active = features[start:end]
            inputs = values[start:end]
            old_sq_sum = grad_sq_sum[active]
            weights = self.weights(grad_sum[active], old_sq_sum)
            errors = softmax(inputs @ weights)
            errors[label] -= 1
            gradient = np.outer(inputs, errors)
            grad_sq_sum[active] = new_sq_sum = old_sq_sum + gradient**2
            grad_sum[active] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
            )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximises held-out likelihood, or 1 with no examples.

    Labels are smoothed with one pseudo-count so that an error-free sample does not push the
    predicted probabilities to 1.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )
    margins = logits.astype(np.float64) - logits.max(axis=1, keepdims=True)

    def loss(temperature: float) -> float:
        scaled = margins / temperature
        return (
            np.log(np.exp(scaled).sum(axis=1)) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(np.geomspace(0.02, 20, 241), key=loss))
