"""Developer survey queries that read their input tables from a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.survey import audiences, languages, mentions, waves, wishes
from tallymill.sources.delimited import parse_with_header
from tallymill.sources.tables import read_table
from tallymill.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

RESPONSE_COLUMNS = [
    "responseid",
    "country",
    "devtype",
    "yearscode",
    *mentions.ANSWER_COLUMNS.values(),
    "remarks",
]


def survey_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV responses into string columns named by the header row."""
    return parse_with_header(
        read_table(spark, data_dir, "survey_csv"), RESPONSE_COLUMNS
    )


def language_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token of both language answers, with the response ID."""
    return mentions.explode_mentions(read_table(spark, data_dir, "survey_responses"))


def language_used_vs_wanted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who use or want each language, and the share of users who want to keep it."""
    return languages.compare_used_and_wanted(
        read_table(spark, data_dir, "survey_responses")
    )


def survey_wave_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each language's share in the archived and delivered surveys, with a z-score for the change."""
    return waves.compare_waves(
        read_table(spark, data_dir, "survey_responses"),
        survey_csv_load(spark, data_dir),
    )


def language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of languages that are used together and compute their lift."""
    return languages.count_language_pairs(
        read_table(spark, data_dir, "survey_responses")
    )


def language_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count switches from languages that respondents use but no longer want to new languages they want."""
    return languages.compute_switch_flows(
        read_table(spark, data_dir, "survey_responses")
    )


def top_languages_by_country(
    spark: SparkSession, data_dir: str, *, top: int = languages.TOP_K_PER_COUNTRY
) -> DataFrame:
    """Return the most used languages in each country (five by default)."""
    return languages.rank_languages_by_country(
        read_table(spark, data_dir, "survey_responses"), top
    )


def language_use_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each language's share by role and coding experience with its overall share."""
    return audiences.compute_usage_by_role(
        read_table(spark, data_dir, "survey_responses")
    )


def frequent_language_stacks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = languages.MIN_STACK_SUPPORT
) -> DataFrame:
    """Find all language combinations used by at least ``min_share`` of respondents (2% by default)."""
    return languages.find_frequent_stacks(
        read_table(spark, data_dir, "survey_responses"), min_share
    )


def wanted_language_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict three new languages that each holdout respondent is likely to want."""
    return wishes.predict_holdout_languages(
        read_table(spark, data_dir, "survey_responses")
    )
