"""Price history per lane and vendor, stored as validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lead, sort_array, when

from tallymill.plans.freight.quotes import LANE_KEYS
from tallymill.storage.scratch import ScratchTable
from tallymill.storage.versioned import VersionedTable

HISTORY_KEYS = [*LANE_KEYS, "vendor"]
_HAS_DATE_AND_VENDOR = "quote_date IS NOT NULL AND vendor IS NOT NULL"
_SCHEMA = (
    "departure_zipcode string, arrival_zipcode string, vendor string, valid_from date, valid_to date, "
    "cost_per_ton decimal(18, 2), quoted_on array<date>"
)


class RateHistory:
    """A persisted table with one row per lane, vendor and price period.

    A vendor's daily price is its lowest quote on that date. A period ends when the price changes,
    and the current period has a null ``valid_to``. Each period stores its quote dates, which is
    enough to split or merge periods when late-arriving quotes are loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA, HISTORY_KEYS)
        self._delivered = ScratchTable(spark, "delivered-prices")

    def read(self) -> DataFrame:
        return self._table.read().drop("quoted_on")

    def merge(self, quotes: DataFrame) -> None:
        """Recompute the periods of the lanes and vendors in ``quotes``. The merge is idempotent."""
        prices = self._delivered.save(
            _compute_daily_prices(quotes.filter(_HAS_DATE_AND_VENDOR))
        )
        if self._table.has_versions():
            existing = self._table.read_matching(prices.select(HISTORY_KEYS).distinct())
            prices = _compute_daily_prices(
                prices.union(
                    existing.selectExpr(
                        *HISTORY_KEYS, "explode(quoted_on)", "cost_per_ton"
                    )
                )
            )
        self._table.write(_collapse_to_periods(prices), self._table.next_version())


def compute_price_periods(quotes: DataFrame) -> DataFrame:
    """Compute the periods that a :class:`RateHistory` of only these quotes would contain, without persisting them."""
    return _collapse_to_periods(
        _compute_daily_prices(quotes.filter(_HAS_DATE_AND_VENDOR))
    ).drop("quoted_on")


def _compute_daily_prices(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy(*HISTORY_KEYS, "quote_date").agg(
        F.min("cost_per_ton").alias("cost_per_ton")
    )


def _collapse_to_periods(prices: DataFrame) -> DataFrame:
    """Collapse daily prices into periods. Window partitions hold one row per date, regardless of quote volume."""
    date_window = Window.partitionBy(HISTORY_KEYS).orderBy("quote_date")
    price_changed = ~col("cost_per_ton").eqNullSafe(
        lag("cost_per_ton").over(date_window)
    )
    return (
        prices.withColumn("changed", price_changed)
        .withColumn(
            "valid_from",
            F.max(when(col("changed"), col("quote_date"))).over(date_window),
        )
        .groupBy(*HISTORY_KEYS, "valid_from", "cost_per_ton")
        .agg(sort_array(collect_list("quote_date")).alias("quoted_on"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy(HISTORY_KEYS).orderBy("valid_from")
            ),
        )
        .select(*HISTORY_KEYS, "valid_from", "valid_to", "cost_per_ton", "quoted_on")
    )
