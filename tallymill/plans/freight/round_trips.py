"""Match each quote to the cheapest return quote (backhaul), since a truck that returns loaded earns on both legs."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.operators.joins import join_nullable_keys
from tallymill.operators.range_joins import BandCondition, conditional_join
from tallymill.plans.freight.quotes import LANE_KEYS
from tallymill.storage.scratch import materialize

OUTBOUND_COLUMNS = ["quote_date", *LANE_KEYS, "vendor", "cost_per_ton"]
RETURN_COLUMNS = [
    "return_date",
    "return_departure",
    "return_arrival",
    "return_vendor",
    "return_cost",
]

REVERSE_LANE_KEYS = {
    "arrival_zipcode": "return_departure",
    "departure_zipcode": "return_arrival",
}
RETURN_WINDOW_DAYS = 14


def build_return_condition(days: int = RETURN_WINDOW_DAYS) -> BandCondition:
    """Build the join condition for return quotes up to ``days`` later, excluding lanes that end where they start."""
    return BandCondition(
        "return_date",
        "quote_date",
        f"date_add(quote_date, {days})",
        "departure_zipcode != arrival_zipcode",
    )


def match_round_trips(
    quotes: DataFrame,
    condition: BandCondition | str = build_return_condition(),
    join_keys: Mapping[str, str] = REVERSE_LANE_KEYS,
) -> DataFrame:
    """Return every dated quote, including duplicates, with its ``return_quotes`` count and cheapest return quote.

    A return quote must match on ``join_keys``, which maps ``OUTBOUND_COLUMNS`` to ``RETURN_COLUMNS``, and
    satisfy ``condition``: a SQL predicate over both sides, or a ``BandCondition``. Ties are broken by
    earliest date and then vendor name.

    Each side is pre-aggregated on the columns used in the join. By default the join therefore runs on one
    row per lane and date instead of per quote, and each date on a busy lane is compared only with nearby dates.
    """
    dated_quotes = materialize(
        quotes.filter("quote_date IS NOT NULL")
        .fillna("", ["vendor"])
        .select(OUTBOUND_COLUMNS),
        "quotes",
    )
    condition_sql = (
        condition
        if isinstance(condition, str)
        else " ".join(map(str, vars(condition).values()))
    )
    referenced_names = {
        *re.findall(r"\w+", condition_sql.lower()),
        *join_keys,
        *join_keys.values(),
    }
    outbound_cols, return_cols = (
        [column for column in side if column in referenced_names]
        for side in (OUTBOUND_COLUMNS, RETURN_COLUMNS)
    )
    return_offers = (
        dated_quotes.toDF(*RETURN_COLUMNS)
        .groupBy(return_cols)
        .agg(
            expr("count(*) AS offers"),
            expr("min(struct(return_cost, return_date, return_vendor)) AS best"),
        )
    )
    outbound = materialize(dated_quotes.select(outbound_cols).distinct(), "outward")
    return_offers = materialize(return_offers, "offers")
    matches = (
        conditional_join(outbound, return_offers, join_keys, condition)
        .groupBy(outbound_cols)
        .agg(expr("sum(offers) AS offers"), expr("min(best) AS best"))
    )
    return join_nullable_keys(dated_quotes, matches, outbound_cols, "left").selectExpr(
        *OUTBOUND_COLUMNS,
        "coalesce(offers, 0) AS return_quotes",
        "best.return_date",
        "best.return_vendor",
        "best.return_cost",
    )
