"""Language usage segmented by respondent role and years of coding experience."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallymill.operators.joins import join_lookup, join_nullable_keys
from tallymill.plans.survey.languages import parse_used_languages
from tallymill.storage.scratch import materialize

GROUP_KEYS = ["role", "experience"]
EXPERIENCE_LEVEL_SQL = r"""CASE WHEN yearscode = 'Under 1 year' THEN 'junior'
                      WHEN yearscode RLIKE r'^\d\d?\z'
                      THEN CASE WHEN int(yearscode) < 3 THEN 'junior'
                                WHEN int(yearscode) < 10 THEN 'intermediate' ELSE 'senior' END END"""


def compute_usage_by_role(responses: DataFrame) -> DataFrame:
    """Compute each language's share of non-empty responses per ``role`` and ``experience`` level.

    ``lift`` is that share divided by the language's overall share, which separates languages typical
    of a group from those that are popular everywhere. Up to two years of coding is ``junior`` and ten
    or more is ``senior``. An unanswered role or level is null and forms its own group.
    """
    counts = materialize(
        parse_used_languages(responses, "devtype", "yearscode")
        .selectExpr(
            "nullif(devtype, 'NA') AS role",
            f"{EXPERIENCE_LEVEL_SQL} AS experience",
            "posexplode(used) AS (position, language)",
        )
        .groupBy(*GROUP_KEYS, "language")
        .agg(
            expr("count(*) AS responses"),
            expr("count_if(position = 0) AS listed_first"),
        ),
        "language-use",
    )
    # Each non-empty response has exactly one language at position 0, so this sum counts responses.
    group_totals = counts.groupBy(GROUP_KEYS).agg(
        expr("sum(listed_first) AS answering")
    )
    total_responses = counts.agg(F.sum("listed_first")).scalar()
    language_totals = counts.groupBy("language").agg(expr("sum(responses) AS users"))
    share = expr("responses / answering")
    return join_lookup(
        join_nullable_keys(counts, group_totals, GROUP_KEYS),
        language_totals,
        "language",
    ).select(
        *GROUP_KEYS,
        "language",
        "responses",
        share.alias("user_share"),
        (share * total_responses / col("users")).alias("lift"),
    )
