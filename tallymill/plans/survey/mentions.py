"""Extract and rank raw language mentions, exactly as respondents typed them.

Tokens are not cleaned: spaces around separators, empty tokens, ``NA`` and duplicates are all kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode

from tallymill.functions.text import split_raw_tokens
from tallymill.storage.files import EXACT_CSV, write_files
from tallymill.storage.scratch import checkpoint

ANSWER_COLUMNS = {"have": "languagehaveworkedwith", "want": "languagewanttoworkwith"}
DEFAULT_TOP_K = 50


def explode_mentions(responses: DataFrame) -> DataFrame:
    """Explode both answers into one ``(responseid, question, language)`` row per token, in a single scan."""
    stack_args = ", ".join(
        f"'{question}', {column}" for question, column in ANSWER_COLUMNS.items()
    )
    return responses.selectExpr(
        "responseid", f"stack(2, {stack_args}) AS (question, answer)"
    ).select(
        "responseid", "question", explode(split_raw_tokens("answer")).alias("language")
    )


def get_top_languages(
    responses: DataFrame, question: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most mentioned tokens for a question, sorted by descending count and then by token."""
    language_column = f"language_{question}"
    return (
        responses.select(
            explode(split_raw_tokens(ANSWER_COLUMNS[question])).alias(language_column)
        )
        .groupBy(language_column)
        .count()
        .orderBy(desc("count"), language_column)
        .limit(k)
    )


def get_ranking_path(output_dir: str, question: str, k: int = DEFAULT_TOP_K) -> str:
    return f"{output_dir}/language{k}_{question}"


def publish_top_languages(
    responses: DataFrame, question: str, output_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Overwrite the question's ranking directory with a single sorted CSV file, and return the ranking."""
    ranking = checkpoint(get_top_languages(responses, question, k))
    write_files(ranking, get_ranking_path(output_dir, question, k), "csv", **EXACT_CSV)
    return ranking
