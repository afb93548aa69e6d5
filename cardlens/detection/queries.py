"""Fraud and anomaly detection queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardlens.detection import (
    cards,
    merchants,
    networks,
    outliers,
    review,
    rules,
    victims,
)
from cardlens.sources.folder import REPORTING_DATE, read_staging, read_star
from cardlens.sources.warehouse import Warehouse


def category_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's mean amount, standard deviation and outlier threshold.

    These statistics explain why a transaction was flagged. The population standard deviation is used, and
    ``upper_limit`` is the largest amount, to the cent, within three standard deviations of the mean.
    """
    return outliers.category_amount_stats(read_star(spark, data_dir))


def anomalous_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions more than three standard deviations above their category's mean.

    Intended for manual review. Each row includes its z-score and its category's mean and standard deviation.
    """
    return outliers.anomalous_transactions(read_star(spark, data_dir))


def category_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomalous transactions in each category, and how many of them are fraud.

    This measures whether an amount more than three standard deviations above the category's mean is a good
    fraud signal. Categories without anomalies are omitted.
    """
    return outliers.category_anomalies(read_star(spark, data_dir))


def category_robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR-based outlier counts per category.

    Extreme amounts inflate the standard deviation and mask each other, whereas quartiles are robust to them. The
    upper fence is three interquartile ranges above the third quartile.
    """
    return outliers.robust_outliers(read_star(spark, data_dir))


def category_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's baseline spend by iterative sigma clipping.

    Each of up to ten iterations removes amounts more than three standard deviations above the mean of the
    remaining amounts. The final mean and standard deviation describe typical purchases.
    """
    return outliers.sigma_clipping(read_star(spark, data_dir))


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 1-hour and 24-hour card velocity features for each transaction.

    Stolen cards are used quickly and at many merchants. The counts, spend, distinct merchants and time since the
    previous transaction use no future data, so they are safe inputs for rules and models.
    """
    return cards.card_velocity(read_staging(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat charges with the same card, merchant and amount within five minutes.

    These are likely terminal errors that should be refunded. Resent rows share a transaction number and are not
    reported.
    """
    return cards.double_charges(read_staging(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive card-present transactions that imply an impossible travel speed.

    More than 100 km at more than 900 km/h suggests a cloned card. Card-not-present purchases and invalid
    coordinates are excluded.
    """
    return cards.impossible_travel(read_staging(spark, data_dir))


def excess_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card-merchant pairs whose refunds exceed their purchases.

    A refund with no matching purchase is a sign of refund fraud. Returns the refund count, the amounts refunded
    and paid, the excess, and whether any purchase was seen, per card and merchant.
    """
    return cards.excess_refunds(read_staging(spark, data_dir))


def fraud_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily card review queue, ranked by the number of detectors triggered and the amount at risk.

    Double charges, impossible travel, bursts and unusual amounts each raise alerts. These are grouped by card and
    day so that an investigator reviews each case once, highest priority first. Fraud labels are not used.
    """
    staging = read_staging(spark, data_dir)
    history = read_star(spark, data_dir)
    return review.publish_review_queue(staging, history, Warehouse.temporary(spark))


def customer_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions far above the customer's historical spend.

    An amount that is normal for a category can be abnormal for a customer. A transaction is flagged if it is more
    than three standard deviations above the mean of at least ten strictly earlier purchases.
    """
    return victims.spend_anomalies(read_star(spark, data_dir))


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's fraudulent transactions into episodes, with their length and loss.

    One stolen card causes many frauds, and an episode groups them into a single incident. A gap of more than 48
    hours ends an episode. Legitimate purchases during it show that the owner still had the card.
    """
    return victims.fraud_episodes(read_star(spark, data_dir))


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common points of purchase: merchants that several customers used shortly before being defrauded.

    Cards may have been skimmed there. A legitimate purchase is suspect if the customer is defrauded within the
    next 30 days, and a merchant is reported if it has at least two such customers.
    """
    return victims.compromised_merchants(read_star(spark, data_dir))


def high_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants whose fraud rate is significantly above their category's.

    Ranking by raw rate favors merchants with very few sales. Instead, the lower bound of the rate's confidence
    interval must exceed the category's rate; ``proven_lift`` is the ratio of the two.
    """
    return merchants.high_fraud_merchants(read_star(spark, data_dir))


def cardholder_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve cards to a person or household across address changes, name changes and card replacements.

    Cards and customers that appear together are linked transitively, so that a case can cover all related cards.
    Each identity uses its smallest card number as its id.
    """
    return networks.cardholder_identities(read_staging(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group victims into rings linked by fraud at the same merchant on the same day.

    Links are transitive, so that related frauds are investigated together. Each victim in a ring of two or more
    is returned with the ring's size and loss.
    """
    return networks.fraud_rings(read_star(spark, data_dir))


def merchant_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by their graph proximity to fraud victims.

    Personalized PageRank propagates risk from the victims over the customer-merchant graph for ten iterations.
    This can flag a merchant that has had no fraud of its own.
    """
    return networks.merchant_risk(read_star(spark, data_dir).facts)


def fraud_rule_backtest(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Backtest the precision and recall of the night, large, online and senior alert rules.

    This estimates a rule's review cost and prevented losses before it goes live. 'any' and 'two_or_more' combine
    the four rules.
    """
    return rules.backtest_rules(read_star(spark, data_dir), as_of)


def risk_segment_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of category, hour, amount band and gender with at least twice the overall fraud rate.

    These are candidates for new alert rules. A segment fixes up to three of the four attributes and leaves the
    others null. It must contain at least five frauds and one percent of all fraud.
    """
    return rules.risky_combinations(read_star(spark, data_dir))
