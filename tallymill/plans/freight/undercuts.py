"""Compare each vendor's price with cheaper competitor prices in overlapping periods, to show when a shipper should switch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import dense_rank, expr, isnotnull, row_number, when

from tallymill.operators.range_joins import OverlapCondition, conditional_join
from tallymill.operators.sizing import repartition_by_size
from tallymill.plans.freight.quotes import LANE_KEYS
from tallymill.storage.scratch import materialize, materialize_and_count

PERIOD_COLUMNS = [*LANE_KEYS, "vendor", "valid_from", "valid_to", "cost_per_ton"]
COMPETITOR_COLUMNS = [
    *LANE_KEYS,
    "rival",
    "rival_from",
    "rival_to",
    "rival_cost",
    "rival_number",
    "rival_place",
]

# Sentinel for open-ended periods, later than any valid quote date.
_OPEN_END_DATE = "DATE'+10000-01-01'"
_BITS_PER_MASK = 64


def find_undercut_periods(
    periods: DataFrame, least_saving_percent: float = 0.0
) -> DataFrame:
    """Add ``cheaper_rivals``, ``undercut_from``, ``best_rival`` and ``best_rival_cost`` to each price period.

    A competitor undercuts a price if it is more than ``least_saving_percent`` cheaper on the same lane on
    any day of the period. ``valid_to`` is exclusive, and null for an open-ended period.
    ``best_rival`` is the cheapest competitor, with ties broken by name. A period that was never undercut
    has zero ``cheaper_rivals`` and nulls in the other added columns.

    The self-join pairs only overlapping periods. A vendor has one price at a time, so the work scales
    with periods times vendors per lane instead of quadratically with the length of the history.
    Pairs are aggregated map-side into bitmasks with one bit per competitor, so they are never shuffled.
    """
    if not 0 <= least_saving_percent < 100:
        raise ValueError("The least saving must be from 0 to below 100 percent.")
    ranked_periods = materialize(_rank_within_lanes(periods), "numbered-periods")
    undercut_condition = OverlapCondition(
        *(
            "valid_from",
            f"coalesce(valid_to, {_OPEN_END_DATE})",
            "rival_from",
            f"coalesce(rival_to, {_OPEN_END_DATE})",
        ),
        also=f"100 * rival_cost < (100 - CAST({least_saving_percent} AS decimal(9, 6))) * cost_per_ton",
        include_end=False,
    )
    undercuts = (
        conditional_join(
            ranked_periods,
            ranked_periods.toDF(*COMPETITOR_COLUMNS),
            LANE_KEYS,
            undercut_condition,
        )
        .groupBy(*LANE_KEYS, "place", expr(f"rival_number div {_BITS_PER_MASK}"))
        .agg(
            expr(f"bit_or(shiftleft(1L, rival_number % {_BITS_PER_MASK})) AS mask"),
            expr("min(greatest(valid_from, rival_from)) AS undercut_from"),
            expr("min(rival_place) AS best_place"),
        )
        .groupBy(*LANE_KEYS, "place")
        .agg(
            expr("sum(bit_count(mask)) AS rivals"),
            expr("min(undercut_from) AS undercut_from"),
            expr("min(best_place) AS best_place"),
        )
    )
    competitor_lookup = ranked_periods.selectExpr(
        *LANE_KEYS,
        "place AS best_place",
        "vendor AS best_rival",
        "cost_per_ton AS best_rival_cost",
    )
    return ranked_periods.join(
        undercuts.join(competitor_lookup, [*LANE_KEYS, "best_place"]),
        [*LANE_KEYS, "place"],
        "left",
    ).selectExpr(
        *PERIOD_COLUMNS,
        "coalesce(rivals, 0) AS cheaper_rivals",
        "undercut_from",
        "best_rival",
        "best_rival_cost",
    )


def _rank_within_lanes(periods: DataFrame) -> DataFrame:
    """Deduplicate periods and add a per-lane ``vendor_number`` and price rank (``place``), cheapest first.

    Each window partition holds at most one row per vendor and date, regardless of quote volume.
    """
    materialized, row_count = materialize_and_count(
        periods.select(PERIOD_COLUMNS), "price-periods"
    )
    lane_window = Window.partitionBy(LANE_KEYS)
    rank_columns = {
        "vendor_number": when(
            isnotnull("vendor"), dense_rank().over(lane_window.orderBy("vendor"))
        ),
        "place": row_number().over(
            lane_window.orderBy("cost_per_ton", "vendor", "valid_from", "valid_to")
        ),
    }
    return (
        repartition_by_size(materialized, 2 * row_count, *LANE_KEYS)
        .distinct()
        .withColumns(rank_columns)
    )
