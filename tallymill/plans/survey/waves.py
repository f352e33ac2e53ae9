"""Compare language shares between two survey waves."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tallymill.plans.survey.languages import parse_used_and_wanted_languages
from tallymill.storage.scratch import materialize


def compare_waves(old_wave: DataFrame, new_wave: DataFrame) -> DataFrame:
    """Compute each wave's response count and share, and a ``z_score``, per question and language.

    Shares are relative to the responses that list any language for the question. The score is from a
    pooled two-proportion z-test, so an absolute value above 2 suggests a significant change.
    Division by zero yields null. Responses are not deduplicated.
    """
    parsed_waves = [
        parse_used_and_wanted_languages(wave).withColumn("is_new", lit(is_new))
        for is_new, wave in enumerate((old_wave, new_wave))
    ]
    counts = materialize(
        parsed_waves[0]
        .union(parsed_waves[1])
        .selectExpr(
            "is_new", "stack(2, 'have', used, 'want', wanted) AS (question, listed)"
        )
        .selectExpr("is_new", "question", "posexplode(listed) AS (position, language)")
        .groupBy("question", "language")
        .agg(
            expr("count_if(is_new = 0) AS old_responses"),
            expr("count_if(is_new = 1) AS new_responses"),
            expr("count_if(is_new = 0 AND position = 0) AS old_first"),
            expr("count_if(is_new = 1 AND position = 0) AS new_first"),
        ),
        "wave-counts",
    )
    # Each non-empty response has exactly one language at position 0, so these sums count responses.
    question_totals = counts.groupBy("question").agg(
        expr("sum(old_first) AS m"), expr("sum(new_first) AS n")
    )
    shares = counts.join(broadcast(question_totals), "question").selectExpr(
        "*",
        "try_divide(old_responses, m) AS old_share",
        "try_divide(new_responses, n) AS new_share",
        "(old_responses + new_responses) / (m + n) AS pooled",
    )
    standard_error = (
        "sqrt(pooled * (1 - pooled) * (try_divide(1, m) + try_divide(1, n)))"
    )
    return shares.selectExpr(
        *(
            "question",
            "language",
            "old_responses",
            "new_responses",
            "old_share",
            "new_share",
        ),
        f"try_divide(new_share - old_share, {standard_error}) AS z_score",
    )
