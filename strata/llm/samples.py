"""Bounded samples of labelled documents, and the logistic model that several scores share."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, values: Sequence, most: int,
                    learn: Column, id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, object]]:
    """Up to ``most`` (text, label) pairs for each value, the same ones on every run.

    Rows are drawn by a hash of their id from those where ``learn`` holds, so the sample does
    not depend on how the tables are laid out.  Rows without a label or text are never drawn.
    """
    chosen = None
    order = F.xxhash64(F.col(id_col).cast("string"), F.lit("sample"))
    for value in values:
        some = (labels.filter(learn & (F.col(label) == F.lit(value)) & F.col(id_col).isNotNull())
                .select(F.col(id_col).alias("_id"), F.col(label).alias("_label"), order.alias("_order"))
                .distinct().orderBy("_order", "_id").limit(most))
        chosen = some if chosen is None else chosen.unionByName(some)
    # At most ``most`` ids for each value, so this side is small whatever the input.
    found = (documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
             .filter(F.col("_text").isNotNull())
             .join(F.broadcast(chosen), "_id").groupBy("_id", "_label", "_order").agg(F.min("_text").alias("_text"))
             .orderBy("_order", "_id").collect())
    return [(row["_text"], row["_label"]) for row in found]


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray | None = None,
                 strength: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights (the last is the intercept) by Newton's method, drawn towards ``prior``."""
    x = np.column_stack([x, np.ones(len(x))])
    start = np.zeros(x.shape[1]) if prior is None else np.asarray(prior, float)
    weights = start.copy()
    pull = np.full(x.shape[1], strength)
    for _ in range(steps):
        p = apply_logistic(x, weights)
        slope = x.T @ (p - y) + pull * (weights - start)
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(pull)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 4.0 / max(1e-12, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def apply_logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -35, 35)))
