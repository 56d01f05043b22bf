"""Shared classifier utilities for sampling labelled rows and fitting small logistic regressions."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.storage.scratch import materialize_with_cleanup

_MAX_NEWTON_STEPS = 100


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id's decimal string, modulo `num_folds`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % num_folds


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` (0 or 1) for up to `max_rows` labelled documents, sampled by id hash.

    Null labels are ignored. Rows are deduplicated by id, keeping the maximum label and the maximum text. The sampled
    ids are broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    sampled_docs = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    return materialize_with_cleanup(
        sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit logistic regression coefficients by damped Newton steps, with L2 regularization towards `prior`.

    Coefficients that the data does not constrain keep their prior values.
    """

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return np.sum(
            np.logaddexp(0, logits) - targets * logits
        ) + l2_penalty / 2 * np.sum((coefficients - prior) ** 2)

    coefficients = prior.astype(float)
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - targets) + l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients
