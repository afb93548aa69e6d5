"""Transaction features for the models. No feature is derived from the fraud label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, hour, log2, signum

from cardlens.functions.geo import great_circle_km, home_position, shop_position
from cardlens.functions.times import age_in_years
from cardlens.star.model import Star


def build_transaction_features(star: Star) -> DataFrame:
    """Return every fact row with its timestamp and low-cardinality features. Unknown feature values are null."""
    facts_df = star.facts_with(
        date=["full_date"],
        merchant=["category", shop_position()],
        customer=["date_of_birth", home_position()],
        how="left",
    )
    return facts_df.withColumn("km", great_circle_km("home", "shop")).select(
        "transaction_id",
        "customer_id",
        col("is_fraud").cast("int"),
        "amount",
        "full_date",
        "category",
        hour("full_date").alias("hour"),
        _log_bin(col("amount").cast("double"), per_doubling=2).alias("amount_bin"),
        _log_bin(col("km"), per_doubling=1).alias("distance_bin"),
        floor(age_in_years("date_of_birth", col("full_date")) / 10).alias("age_decade"),
    )


def _log_bin(value: Column, per_doubling: int) -> Column:
    """Bin ``value`` on a log2 scale. Negative values map to negative bins."""
    return (signum(value) * ceil(per_doubling * log2(F.abs(value) + 1))).cast("int")
