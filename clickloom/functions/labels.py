"""Column expressions for binary labels and probability scores.

Valid labels are 0 and 1. Any other value, including null, marks an unlabelled row to be scored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions.quoting import identifier

UNLABELLED = -1
MIN_PROBABILITY = 1e-15


def is_labelled(label_col: str) -> Column:
    """Return a null-safe check for labelled rows that supports predicate pushdown."""
    return F.expr(
        f"{identifier(label_col)} IS NOT NULL AND {identifier(label_col)} IN (0, 1)"
    )


def label_or_null(label_col: str) -> Column:
    """Return the label, or null for unlabelled rows so that aggregates skip them."""
    return F.expr(
        f"IF({identifier(label_col)} IN (0, 1), {identifier(label_col)}, NULL)"
    )


def label_or_sentinel(label_col: str) -> Column:
    """Return the label, or -1 for unlabelled rows."""
    return F.coalesce(label_or_null(label_col), F.lit(UNLABELLED))


def label_counts(label_col: str) -> list[Column]:
    """Return the aggregate expressions ``labelled_rows`` and ``clicks``."""
    return [
        F.expr(f"count_if({identifier(label_col)} IN (0, 1)) AS labelled_rows"),
        F.expr(f"count_if({identifier(label_col)} = 1) AS clicks"),
    ]


def valid_score(score_col: str) -> Column:
    """Return the score, or null if it is NaN or outside [0, 1]."""
    return F.expr(
        f"IF({identifier(score_col)} BETWEEN 0 AND 1, {identifier(score_col)}, NULL)"
    )


def negative_log_prob(probability: Column | str) -> Column:
    """Return ``-ln`` of the observed outcome's probability, clipped to keep the result finite."""
    return -F.ln(F.greatest(probability, F.lit(MIN_PROBABILITY)))


def row_log_loss(label_col: str, score_col: str) -> Column:
    """Return the per-row log loss, or null for unlabelled rows and invalid scores."""
    label = label_or_null(label_col)
    prob = valid_score(score_col)
    loss = F.when(label == 1, negative_log_prob(prob)).when(
        label == 0, negative_log_prob(1 - prob)
    )
    return F.when(F.isnotnull(prob), loss)
