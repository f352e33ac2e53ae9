"""Fuzzy matching of names within an edit distance of one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tallymill.functions.text import ascii_lower
from tallymill.operators.joins import join_lookup
from tallymill.operators.ordering import add_global_row_number

_CHUNK_SIZE = 64


def add_canonical_spelling(
    df: DataFrame, name_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Add the highest-weighted name within one edit of each name, ignoring ASCII case.

    ``df`` must have one row per name. Ties are broken by code point order, and matches are
    not transitive.

    Two names are within one edit if and only if they share a pattern in which a wildcard replaces one
    code point or is inserted at one position. The best name is therefore a minimum per pattern, with no
    pairwise comparisons. A pattern has at most one spelling per code point, which bounds the window size.
    """
    ranked = add_global_row_number(
        df, [desc(weight_col), name_col], "_rank"
    ).withColumn("_folded", ascii_lower(name_col))
    spellings = ranked.groupBy("_folded").agg(expr("min(_rank) AS _spelling"))
    best_rank_per_pattern = F.min("_spelling").over(
        Window.partitionBy("chunk", "outside", "head", "tail")
    )
    best_ranks = (
        _generate_wildcard_patterns(spellings)
        .withColumn("_best", best_rank_per_pattern)
        .groupBy("_spelling")
        .agg(expr("min(_best) AS _best"))
    )
    names_by_rank = ranked.selectExpr("_rank AS _best", f"{name_col} AS {output_col}")
    matched = join_lookup(ranked, spellings.join(best_ranks, "_spelling"), "_folded")
    return matched.join(names_by_rank, "_best").select(*df.columns, output_col)


def _generate_wildcard_patterns(spellings: DataFrame) -> DataFrame:
    """Generate all wildcard patterns for each spelling; ``gap`` is 1 for an insertion and 0 for a substitution.

    A pattern stores literal text only for the chunk containing its wildcard. The text outside the chunk is
    hashed once per chunk, which keeps very long names cheap to process.
    """
    chunks = (
        spellings.selectExpr("*", "explode(array(0, 1)) AS gap")
        .selectExpr(
            "*",
            f"explode(sequence(0, int(length(_folded) div {_CHUNK_SIZE}))) AS chunk",
        )
        .selectExpr(
            "_spelling",
            "gap",
            "chunk",
            f"substr(_folded, chunk * {_CHUNK_SIZE} + 1, {_CHUNK_SIZE} - gap) AS inside",
            f"""unhex(sha2(left(_folded, chunk * {_CHUNK_SIZE})
                           || substr(_folded, (chunk + 1) * {_CHUNK_SIZE} + 1 - gap), 256)) AS outside""",
            f"least(length(_folded) + gap - chunk * {_CHUNK_SIZE}, {_CHUNK_SIZE}) AS positions",
        )
        .filter("positions > 0")
    )
    return chunks.selectExpr(
        "*", "explode(sequence(0, positions - 1)) AS wildcard"
    ).selectExpr(
        "_spelling",
        "chunk",
        "outside",
        "left(inside, wildcard) AS head",
        "substr(inside, wildcard + 2 - gap) AS tail",
    )
