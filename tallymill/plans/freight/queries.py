"""Entry points that run the freight queries against a directory of input tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.freight import (
    cleaning,
    forecast,
    network,
    prices,
    quotes,
    repair,
    round_trips,
    sentences,
    vendors,
)
from tallymill.plans.freight.rate_history import RateHistory, compute_price_periods
from tallymill.plans.freight.undercuts import find_undercut_periods
from tallymill.sources.tables import read_table
from tallymill.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfer_cost_text")


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.parse_priced_quotes(_read_lines(spark, data_dir))


def parse_transfer_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each line into five string columns and write the result as CSV and JSON Lines."""
    output_dir = output_dir or new_scratch_path(spark, "freight")
    records = sentences.write_outputs(
        sentences.extract_fields(_read_lines(spark, data_dir)), output_dir
    )
    if log.isEnabledFor(logging.INFO):
        log.info("%s", sentences.describe_outputs(spark, output_dir))
    return records


def transfer_output_read_back(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the parsed lines as CSV and JSON Lines, then read both back as a downstream consumer would."""
    output_dir = output_dir or new_scratch_path(spark, "freight")
    sentences.write_outputs(
        sentences.extract_fields(_read_lines(spark, data_dir)), output_dir
    )
    return sentences.read_outputs(spark, output_dir)


def transfer_output_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both outputs and count their records and data files; per-file counts go to the ``audit`` table."""
    output_dir = output_dir or new_scratch_path(spark, "freight")
    sentences.write_outputs(
        sentences.extract_fields(_read_lines(spark, data_dir)), output_dir
    )
    return sentences.audit_outputs(spark, output_dir)


def transfer_quotes_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every line, writing valid ones as typed quotes and quarantining the rest."""
    output_dir = output_dir or new_scratch_path(spark, "checked-quotes")
    return quotes.write_validated_quotes(_read_lines(spark, data_dir), output_dir)


def transfer_line_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quote fields from reworded, concatenated, truncated and otherwise malformed lines."""
    return repair.repair_lines(_read_lines(spark, data_dir))


def freight_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated quotes, including recovered ones, with canonical vendor names."""
    return cleaning.clean_quotes(_read_lines(spark, data_dir))


def lane_cost_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the quoted cost per ton for each lane."""
    return prices.compute_lane_stats(_read_quotes(spark, data_dir))


def freight_quote_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = prices.OUTLIER_FACTOR
) -> DataFrame:
    """Find quotes more than ``factor`` times (five by default) above or below their lane's median cost."""
    return prices.find_outlier_quotes(_read_quotes(spark, data_dir), factor)


def cheapest_vendor_per_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest vendor for each lane and week, along with the lowest competing offer."""
    return prices.find_cheapest_vendors(_read_quotes(spark, data_dir))


def lane_weekly_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each lane's lowest price from one quoted week to the next."""
    return prices.compute_weekly_change(_read_quotes(spark, data_dir))


def vendor_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each vendor is cheapest and the median ratio of its offer to the lowest offer."""
    return prices.compute_price_index(_read_quotes(spark, data_dir))


def freight_round_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = round_trips.RETURN_WINDOW_DAYS,
    condition: str | None = None
) -> DataFrame:
    """Match each quote to the cheapest return quote within ``days`` (two weeks by default) or under a SQL condition."""
    return round_trips.match_round_trips(
        _read_quotes(spark, data_dir),
        condition or round_trips.build_return_condition(days),
    )


def lane_rate_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge quotes into the stored rate history and return the price periods for each lane and vendor."""
    history = RateHistory(spark, output_dir or new_scratch_path(spark, "rate-history"))
    history.merge(_read_quotes(spark, data_dir))
    return history.read()


def lane_rate_undercuts(
    spark: SparkSession, data_dir: str, *, least_saving_percent: float = 0.0
) -> DataFrame:
    """Return each vendor's price periods per lane, with a summary of the competitors that were cheaper during each."""
    return find_undercut_periods(
        compute_price_periods(_read_quotes(spark, data_dir)), least_saving_percent
    )


def vendor_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled and differently cased vendor names to their canonical spelling."""
    return vendors.resolve_canonical_names(_read_lines(spark, data_dir))


def cheapest_freight_routes(
    spark: SparkSession, data_dir: str, *, source_zipcode: str | None = None
) -> DataFrame:
    """Find the cheapest route to each reachable zip code from a source, by default the most quoted departure."""
    return network.find_cheapest_routes(_read_quotes(spark, data_dir), source_zipcode)


def freight_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each zip code in the network of quoted lanes."""
    return network.compute_hub_pagerank(_read_lines(spark, data_dir))


def freight_cost_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = forecast.DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Predict costs for quotes on or after a cutoff date, using a model trained on earlier quotes."""
    return forecast.forecast_quotes(_read_quotes(spark, data_dir), cutoff)
