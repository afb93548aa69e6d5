"""Entry points that run the models on the star schema in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardlens.models import forecast, novelty, risk_factors, scoring, segments
from cardlens.sources.folder import REPORTING_DATE, read_star
from cardlens.sources.warehouse import Warehouse

# The year before the reporting date is held out for scoring; all earlier data is used for training.
TRAINING_CUTOFF = date(2019, 7, 1)


def fraud_scoring(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a fraud probability for each transaction on or after ``cutoff``, training on earlier ones.

    Use the scores to prioritize a review queue. The features are category, hour, amount, distance and age. Labels
    from the holdout period are never used in training. The model is saved, reloaded for scoring, and evaluated
    on that period.
    """
    return scoring.train_and_score(
        read_star(spark, data_dir), Warehouse.temporary(spark), cutoff
    )


def fraud_score_thresholds(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compute alert precision and recall at each fraud probability threshold.

    Use this to choose a threshold whose alert volume the review team can handle.
    The metrics are computed on the holdout period.
    """
    return scoring.alert_thresholds(fraud_scoring(spark, data_dir, cutoff))


def fraud_risk_factors(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate fraud odds ratios for night, weekend, large-amount, online and senior-customer transactions.

    Single-factor breakdowns are confounded by correlated factors. Logistic regression estimates each effect while
    controlling for the others; a ratio above 1 means higher odds of fraud.
    """
    return risk_factors.odds_ratios(read_star(spark, data_dir), as_of)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase category.

    Customers with at least ten purchases are clustered on their share of purchases in each category. A large
    ``distance`` indicates an outlier within the segment.
    """
    return segments.customer_segments(read_star(spark, data_dir))


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's revenue for the next six months.

    Intended for planning. The model is a linear trend plus monthly seasonality. A category needs 24 months of
    history covering all twelve calendar months.
    """
    return forecast.category_forecast(read_star(spark, data_dir))


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each transaction from its category, amount, time and distance.

    Scoring is unsupervised, so it can detect fraud patterns that have not been reported yet. The score sums the
    surprisal, in bits, of those features and of the customer's daily transaction velocity; ``main_reason`` names
    the largest component.
    """
    return novelty.anomaly_scores(read_star(spark, data_dir))
