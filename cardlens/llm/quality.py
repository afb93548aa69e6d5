"""A quality classifier: regularised quadratic discriminant analysis over text statistics.

Good and bad texts are each modelled as a Gaussian. Each covariance is shrunk towards the pooled covariance and then
towards a scaled identity matrix (Friedman, "Regularized discriminant analysis", 1989), by amounts selected through
cross-validation. The inverse Cholesky factor is computed once and stored in the model. Scoring needs no shuffle.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from cardlens.llm.documents import bounded_sample
from cardlens.llm.text_statistics import STATISTICS, text_statistics
from cardlens.llm.workers import map_text_batches, matrix_to_list_array

# Shrinkage values for the grid search, strongest first.
POOLING_GRID = (0.95, 0.8, 0.5, 0.2)
SPHERING_GRID = (0.1, 0.03, 0.01)

_CV_FOLDS = 5
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A class's mean, inverse Cholesky factor of its covariance, and log prior minus half the log determinant."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(np.diag(cholesky_factor)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to an additive constant."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The Gaussians of the bad and good classes. A class is ``None`` if it had no training examples."""

    bad: Gaussian | None
    good: Gaussian | None

    @classmethod
    def estimate(
        cls, features: np.ndarray, labels: np.ndarray, pooling: float, sphering: float
    ) -> "QualityModel":
        """Fit both classes with the given shrinkage parameters, each from 0 (none) to 1 (full)."""
        rows_by_label = {
            label: features[labels == label] for label in np.unique(labels)
        }
        covariances = {
            label: np.cov(rows.T, bias=True) for label, rows in rows_by_label.items()
        }
        pooled_cov = sum(
            covariances[label] * len(rows) / len(labels)
            for label, rows in rows_by_label.items()
        )

        def fit_gaussian(label: int) -> Gaussian | None:
            if label not in rows_by_label:
                return None
            shrunk_cov = (1 - pooling) * covariances[label] + pooling * pooled_cov
            ridge = np.eye(len(shrunk_cov)) * (
                sphering * np.diag(shrunk_cov).mean() + _MIN_VARIANCE
            )
            rows = rows_by_label[label]
            return Gaussian.of(
                rows.mean(axis=0),
                (1 - sphering) * shrunk_cov + ridge,
                len(rows) / len(labels),
            )

        return cls(fit_gaussian(0), fit_gaussian(1))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each row is good: 1 if training had no bad texts, 0 if it had only bad ones."""
        if self.bad is None or self.good is None:
            return np.full(len(features), float(self.bad is None))
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> QualityModel:
    """Fit the classifier on the documents that ``labels`` (``doc_id``, ``quality``) marks as 1 (good) or 0 (bad).

    At most ``max_examples`` labels are sampled, which bounds both the broadcast and the statistics collected to the
    driver. Labels that are null, have no matching document or conflict with each other are ignored.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(consistent_labels, max_examples, "doc_id")), "doc_id"
    )
    features_df = labelled_df.withColumn(
        "statistics",
        map_text_batches(labelled_df, _compute_statistics, "array<double>"),
    )
    # Deduplicate by doc_id so that each id contributes one example.
    examples = features_df.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    examples = examples.toArrow().sort_by("doc_id")
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    targets = examples["label"].to_numpy().astype(int)
    return QualityModel.estimate(
        features, targets, *_choose_shrinkage(features, targets)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability from 0 to 1 that the row's text is good.

    Null and empty texts are scored normally and get the same score. Duplicate rows and rows with a null id each
    produce their own output row, empty input produces no rows, and other columns are ignored.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that score at least ``min_score``."""
    return docs.filter(_score(docs, model) >= min_score)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    return map_text_batches(
        docs,
        lambda texts: pa.array(model.probability(text_statistics(texts.to_pylist()))),
        "double",
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    return matrix_to_list_array(text_statistics(texts.to_pylist()))


def _choose_shrinkage(features: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the strongest shrinkage whose cross-validation error count is within two standard errors of the minimum.

    The bad class has the higher variance, so with weak shrinkage any text that is merely unusual is classified as bad.
    """
    errors = {
        shrinkage: _cross_validation_errors(features, labels, *shrinkage)
        for shrinkage in product(POOLING_GRID, SPHERING_GRID)
    }
    min_errors = min(errors.values())
    return next(
        shrinkage
        for shrinkage, n_errors in errors.items()
        if n_errors <= min_errors + 2 * np.sqrt(min_errors + 1)
    )


def _cross_validation_errors(
    features: np.ndarray, labels: np.ndarray, pooling: float, sphering: float
) -> int:
    n_errors = 0
    for fold in range(_CV_FOLDS):
        test_mask = np.arange(len(labels)) % _CV_FOLDS == fold
        model = QualityModel.estimate(
            features[~test_mask], labels[~test_mask], pooling, sphering
        )
        n_errors += np.count_nonzero(
            (model.probability(features[test_mask]) >= 0.5) != labels[test_mask]
        )
    return n_errors
