"""Predict which new languages a respondent will want to use."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.operators.joins import join_lookup
from tallymill.operators.pairs import count_array_pairs
from tallymill.operators.recommending import rank_by_popularity, recommend
from tallymill.plans.survey.languages import (
    parse_used_and_wanted_languages,
    parse_used_languages,
)
from tallymill.storage.scratch import materialize

IS_HOLDOUT = "(right(responseid, 1) IN ('0', '5')) IS TRUE"
# Smoothing term added to each language's user count, so rare write-ins do not get extreme adoption rates.
PRIOR_USERS = 20


def predict_holdout_languages(responses: DataFrame, k: int = 3) -> DataFrame:
    """Train on about 80% of the responses and predict for the holdout set (IDs ending in 0 or 5)."""
    return predict_wanted_languages(
        responses.filter(f"NOT {IS_HOLDOUT}"), responses.filter(IS_HOLDOUT), k
    )


def predict_wanted_languages(
    train: DataFrame, test: DataFrame, k: int = 3
) -> DataFrame:
    """Recommend ``k`` unused languages for each ID in ``test``, as ``(responseid, place, language)``.

    Each language a respondent uses adds to a candidate's score the smoothed share of its users in
    ``train`` who want the candidate but do not use it yet. Wanted languages in ``test`` are not read.
    """
    examples = materialize(
        parse_used_and_wanted_languages(train).selectExpr(
            "used", "array_except(wanted, used) AS new"
        ),
        "examples",
    )
    language_counts = (
        examples.selectExpr(
            "size(used) AS uses", "posexplode(concat(used, new)) AS (position, item)"
        )
        .groupBy("item")
        .agg(
            expr("count_if(position < uses) AS users"),
            expr("count_if(position >= uses) AS votes"),
        )
    )
    adoption_counts = count_array_pairs(examples, "used", "new").toDF(
        "item", "suggestion", "adopters"
    )
    adoption_rates = join_lookup(adoption_counts, language_counts, "item").selectExpr(
        "item", "suggestion", f"adopters / (users + {PRIOR_USERS}) AS rate"
    )
    user_items = (
        parse_used_languages(test, "responseid")
        .selectExpr("responseid AS user", "explode_outer(used) AS item")
        .distinct()
    )
    predictions = recommend(
        materialize(user_items, "used"),
        rank_by_popularity(language_counts),
        adoption_rates,
        k,
    )
    return predictions.toDF("responseid", "place", "language")
