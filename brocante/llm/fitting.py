"""Shared classifier training utilities: bounded sampling of labelled text, optimization and calibration."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.functions.columns import translate, uniform_hash
from brocante.llm.batches import sanitize_text

MAX_CLASSES = 1000

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    sample_size: int,
    balanced: bool = False,
) -> DataFrame:
    """Sample up to ``sample_size`` labelled documents, returning ``doc_id``, ``label`` and full ``text``.

    Sampling is deterministic, based on a hash of the ID. If ``balanced``, classes are sampled
    equally, up to the number of documents each has. Null IDs and labels are dropped, documents with
    multiple labels use the smallest, and results are deduplicated on label and text.
    """
    labels = labels.select("doc_id", F.col(label).alias("label")).dropna()
    class_counts = dict(labels.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} different values")
    population_size = (
        translate(F.col("label"), class_counts, 0)
        if balanced
        else sum(class_counts.values())
    )
    expected_rank = uniform_hash("doc_id") * population_size
    sampled_labels = (
        labels.filter(expected_rank < 2 * sample_size)
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(expected_rank, "doc_id")
        .limit(sample_size)
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("label", sanitize_text().alias("text"))
        .agg(F.min("doc_id").alias("doc_id"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Objective, initial_params: np.ndarray, steps: int = 300
) -> np.ndarray:
    """Minimize a smooth function using L-BFGS. ``objective`` must return its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-7 * abs(loss):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from past steps and gradient changes."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result


def calibrate(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling and return the slope and intercept that map a score to log-odds.

    ``positives`` and ``negatives`` hold the example counts for each score. Targets are smoothed
    away from 0 and 1 so the slope stays finite for perfectly separable classes.
    """
    num_positives = positives.sum()
    num_negatives = negatives.sum()
    targets = positives * (num_positives + 1) / (num_positives + 2) + negatives / (
        num_negatives + 2
    )
    totals = positives + negatives
    design_matrix = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ params
        loss = totals @ np.logaddexp(0, logits) - targets @ logits
        return loss, (totals * sigmoid(logits) - targets) @ design_matrix

    return minimize(log_loss, np.zeros(2))
