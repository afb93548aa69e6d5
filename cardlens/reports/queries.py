"""Entry points that run each report against the star schema in a data directory.

The reports share these measures: ``txns`` is the fact row count, ``revenue`` is the total amount including fraud
and refunds, ``frauds`` is the sum of the fraud label, ``fraud_pct`` is frauds as a percentage of transactions and
``fraud_loss`` is the total fraudulent amount. A report that uses a dimension includes only the fact rows with a
matching key in that dimension.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardlens.reports import cube, customers, fraud, overview, seasons, trends
from cardlens.reports.rollups import Rollups
from cardlens.sources.folder import REPORTING_DATE, read_star


def _load_rollups(spark: SparkSession, data_dir: str) -> Rollups:
    return Rollups(read_star(spark, data_dir))


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-level KPIs for the whole fact table.

    Always returns one row. Fact rows with unmatched foreign keys are included, so these serve as control totals
    for the other reports.
    """
    return overview.overall_kpis(_load_rollups(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period covered, volume, revenue, fraud rate and total loss.

    Always returns one row, which feeds the KPI cards at the top of the dashboard.
    """
    return overview.executive_summary(_load_rollups(spark, data_dir))


def yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly volume, revenue and fraud metrics.

    Sorted by year, to show whether fraud is growing faster than the business.
    """
    return overview.yearly_kpis(_load_rollups(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and fraud metrics per merchant category.

    Shows which categories drive revenue, along with the average transaction amount of each.
    """
    return overview.category_summary(_load_rollups(spark, data_dir))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue and by fraud rate.

    Comparing the two ranks highlights low-revenue, high-fraud categories. Ties share a rank.
    """
    return overview.category_ranking(_load_rollups(spark, data_dir))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by revenue.

    Identifies the key accounts. Revenue is aggregated per merchant id, and ties are broken by ascending id.
    """
    return overview.top_merchants(_load_rollups(spark, data_dir))


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate and loss per merchant category.

    Sorted by descending fraud rate, to show where stricter checks would be most effective.
    """
    return fraud.fraud_by_category(_load_rollups(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per hour of the day.

    Sorted by descending fraud rate, to show when alerts should be strictest.
    """
    return fraud.fraud_by_hour(_load_rollups(spark, data_dir))


def fraud_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate and loss for five amount bands.

    Shows whether fraud is more common in large purchases. The bands are under $10, up to $50, up to $100,
    up to $500 (each "up to" is inclusive), and everything else, including null amounts.
    """
    return fraud.fraud_by_amount_band(_load_rollups(spark, data_dir))


def fraud_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud on weekends and weekdays.

    Sorted by descending fraud rate, to show whether weekends need more review staff.
    """
    return fraud.fraud_by_day_type(_load_rollups(spark, data_dir))


def fraud_by_home_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud metrics by distance from the cardholder's home to the merchant.

    Stolen cards tend to be used far from home. The band boundaries are 25, 100 and 500 km; missing or invalid
    coordinates fall into the 'unknown' band.
    """
    return fraud.fraud_by_home_distance(read_star(spark, data_dir))


def riskiest_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the hour, category, age band and amount band with the highest fraud rate.

    Summarizes the four reports by taking the top segment from each, regardless of segment size.
    """
    return fraud.riskiest_segments(_load_rollups(spark, data_dir), as_of)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, revenue and fraud metrics.

    This is the base time series, sorted chronologically. Months without transactions are omitted.
    """
    return trends.monthly_revenue(_load_rollups(spark, data_dir))


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud count, loss and rate per month.

    Sorted chronologically, to show whether fraud controls are working. Months without fraud are included.
    """
    return trends.monthly_fraud_trend(_load_rollups(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue and fraud metrics per day of the week.

    Sorted with the busiest day first, for capacity planning.
    """
    return trends.weekday_revenue(_load_rollups(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and revenue per hour of the day.

    Sorted by hour. Provides a baseline of normal daily activity for spotting night-time fraud.
    """
    return trends.hourly_activity(_load_rollups(spark, data_dir))


def monthly_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and fraud counts with trailing three-month moving averages.

    The averages smooth out monthly variation. The window covers the current row and up to two preceding rows,
    so it is shorter at the start of the series and skips months without transactions.
    """
    return trends.monthly_moving_avg(_load_rollups(spark, data_dir))


def yearly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date revenue and each month's share.

    The running total resets each January, so year-to-date figures can be compared across years.
    """
    return trends.yearly_running_total(_load_rollups(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense weekday-by-hour grid of activity and fraud metrics.

    Always returns 168 cells, from Monday (1) to Sunday (7), so the heatmap has no gaps. Each cell includes its
    share of that weekday's transactions.
    """
    return trends.weekday_hour_heatmap(_load_rollups(spark, data_dir))


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series with trailing 7-day and 30-day fraud rates.

    Daily rates are too noisy on their own; a 7-day rate above the 30-day rate indicates rising fraud. Days
    without transactions are zero-filled.
    """
    return trends.daily_fraud_trend(_load_rollups(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per category.

    The year-over-year comparison controls for seasonality. Growth is null unless the baseline month had
    positive revenue.
    """
    return seasons.category_growth(read_star(spark, data_dir))


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seasonality index per category and month of the year.

    An index of 100 is the category's monthly average. This helps distinguish seasonal peaks from real growth.
    """
    return seasons.category_seasonality(read_star(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue.

    Identifies the highest-value cardholders. Customers who share a name are ranked separately by id.
    """
    return customers.top_customers(_load_rollups(spark, data_dir))


def fraud_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate and loss per cardholder gender.

    Part of the demographic profile of fraud victims. Unknown gender is reported as a separate group.
    """
    return customers.fraud_by_gender(_load_rollups(spark, data_dir))


def fraud_by_age_band(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return fraud metrics for six cardholder age bands.

    Shows which age groups are targeted. Age is calculated on ``as_of``, not on the transaction date, and
    unknown birth dates fall into the oldest band.
    """
    return customers.fraud_by_age_band(_load_rollups(spark, data_dir), as_of)


def top_jobs_by_fraud_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten occupations by fraud loss.

    Shows where cardholder warnings would prevent the most loss. Ties are broken by ascending job title.
    """
    return customers.top_jobs_by_fraud_loss(_load_rollups(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and fraud metrics for every cardholder state.

    Unlike ``top_states``, the result is not limited, so it can populate a map.
    """
    return customers.state_summary(_load_rollups(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cardholder states by revenue.

    Shows the largest markets and the fraud rate of each.
    """
    return customers.top_states(_load_rollups(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with their cumulative share of the total.

    Position, decile and cumulative share show how much the business depends on a few customers.
    """
    return customers.revenue_concentration(_load_rollups(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first transaction month.

    Overall totals hide churn. For each cohort and month offset, the result gives the number of active customers,
    their share of the cohort, the number of fraud victims among them and their revenue.
    """
    return customers.cohort_retention(read_star(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customers, fraud victims, revenue and loss by city, state and overall.

    Supports map drill-down: every ``level`` sums to the same totals. Customers without transactions are included.
    """
    return customers.geography_rollup(read_star(spark, data_dir))


def top_merchants_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three merchants by fraud loss for each cardholder state.

    Gives regional teams initial leads to investigate, each with its distinct victim count.
    """
    return customers.top_merchants_per_state(read_star(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for every combination of the year, category, state and gender filters.

    Distinct customer counts are not additive across filters, so the dashboard needs them precomputed.
    ``rolled_up`` is a bitmask of the rolled-up columns: year (8), category (4), state (2) and gender (1).
    """
    return cube.kpi_cube(read_star(spark, data_dir))
