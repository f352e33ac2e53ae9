"""Language reports: used versus wanted, co-occurrence and switching.

These reports count responses, not mentions. A response's languages are the distinct, trimmed
tokens of its answer, excluding empty tokens and ``NA``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, struct, try_divide

from tallymill.functions.structs import expand_struct
from tallymill.functions.text import token_set
from tallymill.operators.itemsets import frequent_itemsets
from tallymill.operators.joins import join_nullable_keys
from tallymill.operators.ordering import top_k_per_group
from tallymill.operators.pairs import count_array_pairs
from tallymill.plans.survey.mentions import ANSWER_COLUMNS
from tallymill.storage.scratch import materialize

TOP_K_PER_COUNTRY = 5
MIN_STACK_SUPPORT = 0.02


def parse_used_languages(responses: DataFrame, *keep_columns: str) -> DataFrame:
    """Parse each response's ``used`` languages into a sorted array."""
    return responses.select(
        *keep_columns,
        expand_struct(struct(token_set(ANSWER_COLUMNS["have"]).alias("used"))),
    )


def parse_used_and_wanted_languages(responses: DataFrame) -> DataFrame:
    """Parse each response's ``used`` and ``wanted`` languages into sorted arrays."""
    used, wanted = (
        token_set(ANSWER_COLUMNS[question]) for question in ("have", "want")
    )
    return responses.select(
        expand_struct(struct(used.alias("used"), wanted.alias("wanted")))
    )


def compare_used_and_wanted(responses: DataFrame) -> DataFrame:
    """Count the responses that use each language, want it, or both, and compute its retention rate."""
    return (
        parse_used_and_wanted_languages(responses)
        .selectExpr(
            "*", "posexplode(array_union(used, wanted)) AS (position, language)"
        )
        .selectExpr(
            "language",
            "position < size(used) AS uses",
            "array_contains(wanted, language) AS wants",
        )
        .groupBy("language")
        .agg(
            expr("count_if(uses) AS used_by"),
            expr("count_if(wants) AS wanted_by"),
            expr("count_if(uses AND wants) AS kept_by"),
        )
        .withColumn("keep_share", try_divide("kept_by", "used_by"))
    )


def count_language_pairs(responses: DataFrame) -> DataFrame:
    """Count co-occurring language pairs and compute their lift. A lift of 1 indicates independence."""
    # Language names are never empty, so '' is a safe sentinel. Prepending it lets the same pass count
    # each language's users, as ('', language), and all non-empty responses, as ('', '').
    language_lists = (
        parse_used_languages(responses)
        .filter("size(used) > 0")
        .selectExpr("array_prepend(used, '') AS used")
    )
    counts = materialize(
        count_array_pairs(language_lists, "used", "used").filter(
            "first < second OR first = ''"
        ),
        "pairs",
    )
    user_counts = counts.filter("first = ''").drop("first")
    pairs = counts.filter("first != ''")
    for side in ("first", "second"):
        pairs = pairs.join(user_counts.toDF(side, f"{side}_users"), side)
    total_responses = user_counts.filter("second = ''").select("count").scalar()
    lift = (
        expr("double(count)")
        * total_responses
        / expr("double(first_users) * second_users")
    )
    return pairs.withColumn("lift", lift).selectExpr(
        "first AS language_a", "second AS language_b", "count AS responses", "lift"
    )


def compute_switch_flows(responses: DataFrame) -> DataFrame:
    """Count responses that drop one language and adopt another, and their share of all that drop it.

    Responses with no wanted languages are excluded because they give no evidence of switching.
    """
    switches = (
        parse_used_and_wanted_languages(responses)
        .filter("size(wanted) > 0")
        .selectExpr(
            "array_except(used, wanted) AS dropped",
            "array_append(array_except(wanted, used), '') AS adopted",
        )
    )
    # Language names are never empty, so the '' sentinel lets the same pass count all drops per language.
    counts = materialize(
        count_array_pairs(switches, "dropped", "adopted"), "language-flows"
    )
    leaver_counts = counts.filter("second = ''").selectExpr("first", "count AS leavers")
    flows = counts.filter("second != ''").join(leaver_counts, "first")
    return flows.selectExpr(
        "first AS from_language",
        "second AS to_language",
        "count AS responses",
        "count / leavers AS leaver_share",
    )


def rank_languages_by_country(
    responses: DataFrame, k: int = TOP_K_PER_COUNTRY
) -> DataFrame:
    """Return each country's ``k`` most used languages, with their share of its non-empty responses."""
    counts = (
        parse_used_languages(responses, "country")
        .selectExpr("country", "posexplode(used) AS (position, language)")
        .groupBy("country", "language")
        .agg(
            expr("count(*) AS responses"),
            expr("count_if(position = 0) AS listed_first"),
        )
    )
    # Each non-empty response has exactly one language at position 0, so this sum counts responses.
    country_totals = counts.groupBy("country").agg(
        expr("sum(listed_first) AS answering")
    )
    top_languages = top_k_per_group(
        counts, ["country"], [desc("responses"), "language"], k
    )
    return join_nullable_keys(top_languages, country_totals, ["country"]).selectExpr(
        "country",
        "place",
        "language",
        "responses",
        "responses / answering AS user_share",
    )


def find_frequent_stacks(
    responses: DataFrame, min_support: float = MIN_STACK_SUPPORT
) -> DataFrame:
    """Find all language combinations used by at least ``min_support`` of the non-empty responses."""
    return frequent_itemsets(
        parse_used_languages(responses), "used", min_support
    ).selectExpr(
        "array_join(itemset, ';') AS language_set",
        "size(itemset) AS set_size",
        "count AS responses",
    )
