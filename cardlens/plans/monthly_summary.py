"""A monthly summary table, updated incrementally with new and late-arriving transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, struct, year

from cardlens.functions.exact import money_sum, sum_or_zero
from cardlens.functions.row_rules import all_present
from cardlens.functions.times import purchase_time
from cardlens.operators.joins import prefilter_for_join
from cardlens.reports.rollups import Rollups
from cardlens.sources.scratch import materialize
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star

MONTH_KEY = ["year", "month"]


class MonthlySummary:
    """Maintains ``monthly_summary``, partitioned by month, as the sum of a base table and an additions table.

    ``monthly_summary_base`` holds the monthly fact totals as of the last ``rebuild``, and
    ``monthly_summary_additions`` every transaction added since. A month is always recomputed from those two
    rather than incremented, so an interrupted run can be retried without double counting.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("monthly_summary")
        self._base = warehouse.table("monthly_summary_base")
        self._additions = warehouse.table("monthly_summary_additions")

    def rebuild(self, star: Star) -> None:
        """Aggregate all facts with a known timestamp and clear the additions. Call after loading the fact table."""
        totals_df = Rollups(star).by_time.filter(all_present("first_ts"))
        with_month_df = totals_df.withColumns(
            {**_month_columns("first_ts"), "added_txns": lit(0)}
        )
        base_df = self._base.replace(_sum_by_month(with_month_df))
        self._additions.clear()
        self.table.replace(base_df, MONTH_KEY)

    def add(self, staging_df: DataFrame, facts_df: DataFrame) -> None:
        """Add staging rows with new transaction numbers, overwriting only the affected month partitions.

        Duplicates are resolved by highest fraud label, then amount, then timestamp.
        """
        valid_df = staging_df.select(
            "trans_num", "is_fraud", "amt", purchase_time()
        ).filter(all_present("trans_num", "full_date"))
        deduplicated_df = valid_df.groupBy("trans_num").agg(
            F.max(struct("is_fraud", "amt", "full_date")).alias("best")
        )
        processed_keys_df = facts_df.select("trans_num").union(
            self._additions.create(valid_df.schema).read().select("trans_num")
        )
        existing_keys_df = prefilter_for_join(
            processed_keys_df, staging_df, ["trans_num"]
        ).distinct()
        self._additions.append(
            deduplicated_df.join(existing_keys_df, "trans_num", "left_anti").select(
                "trans_num", "best.*"
            )
        )

        additions_df = self._additions.read().withColumns(
            {
                **_month_columns("full_date"),
                "txns": lit(1),
                "revenue": col("amt"),
                "frauds": col("is_fraud"),
                "added_txns": lit(1),
            }
        )
        base_df = self._base.read()
        summary_df = _sum_by_month(base_df.union(additions_df.select(base_df.columns)))
        changed_months_df = summary_df.join(
            self.table.read(), [*MONTH_KEY, "added_txns"], "left_anti"
        )
        self.table.replace_partitions(materialize(changed_months_df), MONTH_KEY)


def _month_columns(timestamp_col: str) -> dict[str, Column]:
    return {"year": year(timestamp_col), "month": month(timestamp_col)}


def _sum_by_month(df: DataFrame) -> DataFrame:
    return df.groupBy(MONTH_KEY).agg(
        F.sum("txns").alias("txns"),
        money_sum("revenue").alias("revenue"),
        sum_or_zero("frauds").alias("frauds"),
        F.sum("added_txns").alias("added_txns"),
    )
