"""Queries over the raw delivered files in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.plans.deliveries.profile import profile_fields
from tallymill.sources.tables import read_table


def csv_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the delivered CSV files and infer its type."""
    weather, orders, survey = (
        read_table(spark, data_dir, name).withColumn("source", lit(name))
        for name in ("weather_csv", "customer_orders_csv", "survey_csv")
    )
    return profile_fields(weather.union(orders).union(survey.filter("line_no != 1")))
