"""Shared classifier training utilities: holdout split, bounded sampling of labelled texts and L-BFGS."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.corpus import text_or_empty
from airledger.scratch import materialize_with_metrics

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` documents by id hash, returning `text` and the columns of `labels`.

    `labels` has `doc_id` and binary (0/1) columns; rows with a null are dropped. Texts are deduplicated
    so that a frequently copied document cannot bias a model. Conflicting labels resolve to 1. If several
    texts share an id, the first in code point order is kept, so the limit holds even with duplicate ids.
    """
    label_aggs = [
        F.max(name).alias(name) for name in labels.columns if name != "doc_id"
    ]
    valid_labels = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(*label_aggs)
        .join(docs, "doc_id", "left_semi")
    )
    valid_labels, metrics = materialize_with_metrics(valid_labels, n=F.count("*"))
    # Prefilter so the single task that merges the top rows reads a few times the sample size, not all labels.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.filter(
        sample_key * metrics["n"] <= 2 * max_documents + 100
    )
    sampled = candidates.orderBy(sample_key, "doc_id").limit(max_documents)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    unique_docs = (
        texts.filter("text != ''")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), *label_aggs)
    )
    return unique_docs.groupBy("text").agg(F.min("doc_id").alias("doc_id"), *label_aggs)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise(objective: Objective, n_weights: int, max_steps: int = 300) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. `objective` must return its value and gradient."""
    weights = np.zeros(n_weights)
    value, gradient = objective(weights)
    history = deque(maxlen=20)
    for _ in range(max_steps):
        step = _quasi_newton_step(gradient, history)
        while -(gradient @ step) > 1e-7 * (1 + abs(value)):
            new_value, new_gradient = objective(weights + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        history.append((step, new_gradient - gradient))
        weights = weights + step
        value = new_value
        gradient = new_gradient
    return weights


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS step from recent steps and gradient differences using the two-loop recursion."""
    if not history:
        return -gradient / (1 + np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
