"""Adjusted fraud odds ratios for known risk factors, each controlling for the others."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from cardlens.detection.rules import aggregate_by_risk_flags
from cardlens.sources.literals import create_literal_df
from cardlens.star.model import Star

FACTORS = ["night", "weekend", "large", "online", "senior"]

_OUTPUT_SCHEMA = "factor string, txns bigint, odds_ratio double"
_MAX_NEWTON_STEPS = 200


def odds_ratios(
    star: Star, as_of: date | None = None, l2_penalty: float = 0.00005
) -> DataFrame:
    """Fit a ridge logistic regression and return the odds ratio of each factor and the intercept.

    The objective is mean log loss plus ``l2_penalty`` times the sum of the squared factor coefficients. It depends
    only on the counts for the 32 factor combinations, so Spark aggregates the star schema in one pass and the
    exact optimum is computed on the driver from those rows. The result is empty unless both classes are present.
    """
    counts_df = aggregate_by_risk_flags(star, FACTORS, as_of, how="inner")
    cells = np.array(
        counts_df.select(*FACTORS, "txns", "frauds").collect(), dtype=float
    ).reshape(-1, len(FACTORS) + 2)
    txns, frauds = cells[:, -2], cells[:, -1]
    if not 0 < frauds.sum() < txns.sum():
        return create_literal_df(counts_df.sparkSession, [], _OUTPUT_SCHEMA)

    design_matrix = np.column_stack([cells[:, :-2], np.ones(len(cells))])
    penalties = np.array([l2_penalty] * len(FACTORS) + [0.0])
    coefficients = _minimise_log_loss(
        design_matrix, txns / txns.sum(), frauds / txns.sum(), penalties
    )
    rows = zip(
        [*FACTORS, "intercept"],
        map(int, design_matrix.T @ txns),
        np.exp(coefficients).tolist(),
        strict=True,
    )
    return create_literal_df(counts_df.sparkSession, rows, _OUTPUT_SCHEMA)


def _minimise_log_loss(
    design_matrix: np.ndarray,
    weights: np.ndarray,
    fraud_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run damped Newton's method. Each step changes any cell's log odds by at most 1, so the loss keeps decreasing."""
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (weights * probs - fraud_weights)
            + 2 * penalties * coefficients
        )
        hessian = design_matrix.T * (
            weights * probs * (1 - probs)
        ) @ design_matrix + np.diag(2 * penalties)
        step = np.linalg.lstsq(hessian, gradient)[0]
        max_logit_change = np.abs(design_matrix @ step).max()
        coefficients -= step / max(max_logit_change, 1.0)
        if max_logit_change < 1e-10:
            return coefficients
    raise ArithmeticError(
        "The regression did not converge; a factor may separate the labels, so raise the ridge"
    )
