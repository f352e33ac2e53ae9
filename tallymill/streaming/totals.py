"""Running aggregates kept in Spark's state store and upserted into result tables as they change.

Partial aggregation before the shuffle reduces a hot key to one row per task. For high-cardinality
keys, set ``spark.sql.streaming.stateStore.providerClass`` to RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tallymill.operators.ordering import top_k_per_group
from tallymill.plans.freight.quotes import LANE_KEYS, parse_priced_quotes
from tallymill.plans.orders.ledger import (
    TOTALS_SCHEMA,
    compute_customer_totals,
    compute_stats_from_totals,
)
from tallymill.plans.survey.mentions import DEFAULT_TOP_K, explode_mentions
from tallymill.plans.weather.deliveries import parse_measure
from tallymill.storage.versioned import VersionedTable
from tallymill.streaming.job import StreamJob


class _UpsertedAggregate(StreamJob):
    output_mode = "update"
    schema: str
    keys: list[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = VersionedTable(spark, f"{folder}/result", self.schema, self.keys)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class StationMinimums(_UpsertedAggregate):
    """Track the count and minimum of TMIN readings per station from a stream of CSV ``line`` values."""

    schema = "stationid string, readings bigint, min_temp float"
    keys = ["stationid"]

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return (
            parse_measure(lines_df)
            .groupBy(self.keys)
            .agg(expr("count(*) AS readings"), expr("min(temperature) AS min_temp"))
        )


class CustomerSpend(_UpsertedAggregate):
    """Track each customer's order count and total, maximum and mean order amount."""

    schema = TOTALS_SCHEMA
    keys = ["cust_id"]

    def prepare(self, orders_df: DataFrame) -> DataFrame:
        return compute_customer_totals(orders_df)

    def result(self) -> DataFrame:
        return compute_stats_from_totals(super().result())


class RateCard(_UpsertedAggregate):
    """Track each vendor's latest price per lane, by quote date rather than arrival order."""

    schema = (
        "departure_zipcode string, arrival_zipcode string, vendor string, "
        "quote_date date, cost_per_ton decimal(18, 2)"
    )
    keys = [*LANE_KEYS, "vendor"]

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return (
            parse_priced_quotes(lines_df)
            .filter("quote_date IS NOT NULL AND vendor IS NOT NULL")
            .groupBy(self.keys)
            .agg(expr("max(struct(quote_date, -cost_per_ton AS saving)) AS best"))
            .selectExpr(
                *self.keys,
                "best.quote_date AS quote_date",
                "-best.saving AS cost_per_ton",
            )
        )


class LanguageRankings(StreamJob):
    """Track the top-k languages by mention count for each of the two survey questions.

    Counts never decrease, so a language can only enter the top k in a batch that mentions it. Each
    batch therefore only needs to rank the previous top k and the languages whose counts changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, length: int = DEFAULT_TOP_K):
        super().__init__(spark, folder)
        self._length = length
        schema = "question string, place int, language string, mentions bigint"
        self._rankings = VersionedTable(spark, f"{folder}/result", schema)

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return (
            explode_mentions(responses_df)
            .groupBy("question", "language")
            .agg(expr("count(*) AS mentions"))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            batch_df.unionByName(self._rankings.read(before=batch_id).drop("place"))
            .groupBy("question", "language")
            .agg(expr("max(mentions) AS mentions"))
        )
        ranked_df = top_k_per_group(
            candidates_df, ["question"], [desc("mentions"), "language"], self._length
        )
        self._rankings.replace(ranked_df, batch_id)

    def result(self) -> DataFrame:
        return self._rankings.read()
