"""Monthly cohort retention and growth accounting.

Windows partitioned by user process one row per month. Unpartitioned windows process only monthly aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lag, lead

from tallymill.functions.dates import format_month_index
from tallymill.plans.sessions.activity import get_known_user_months


def compute_retention(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort that is active in each month, from its first month onward."""
    active_counts = (
        _get_distinct_user_months(channels, timestamps)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("userid")))
        .groupBy("cohort", "month")
        .count()
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    month_ranges = active_counts.withColumn(
        "end", F.max("month").over(Window.partitionBy()) + 1
    ).withColumns(
        {
            "cohort_users": first("count").over(cohort_window),
            "until": coalesce(lead("month").over(cohort_window), "end"),
        }
    )
    return (
        month_ranges.selectExpr("*", "explode(sequence(month, until - 1)) AS filled")
        .select(
            format_month_index("cohort").alias("cohort_month"),
            expr("filled - cohort AS months_since"),
            "cohort_users",
            expr("if(filled = month, count, 0) AS active_users"),
        )
        .withColumn("retention", expr("active_users / cohort_users"))
    )


def compute_growth_accounting(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count each month's new, retained and returning users, and those who churned since the previous month."""
    months_since_active = col("month") - lag("month").over(
        Window.partitionBy("userid").orderBy("month")
    )
    monthly_counts = (
        _get_distinct_user_months(channels, timestamps)
        .withColumn("away", months_since_active)
        .groupBy("month")
        .agg(
            expr("count(*) AS mau"),
            expr("count_if(away IS NULL) AS new_users"),
            expr("count_if(away = 1) AS retained_users"),
            expr("count_if(away > 1) AS returning_users"),
        )
    )
    month_window = Window.orderBy("month")
    gap_filled = (
        monthly_counts.withColumn("next", lead("month").over(month_window))
        .selectExpr(
            "*", "explode(sequence(month, coalesce(next - 1, month))) AS filled"
        )
        .selectExpr(
            "filled AS month",
            *[
                f"if(filled = month, {name}, 0) AS {name}"
                for name in monthly_counts.columns[1:]
            ],
        )
    )
    lost_users = lag("mau", 1, 0).over(month_window) - col("retained_users")
    return gap_filled.withColumn("lost_users", lost_users).withColumn(
        "month", format_month_index("month")
    )


def _get_distinct_user_months(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    return (
        get_known_user_months(channels, timestamps).select("userid", "month").distinct()
    )
