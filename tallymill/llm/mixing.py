"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.columns import unused_column_name
from tallymill.operators.joins import join_nullable_keys
from tallymill.operators.ordering import add_global_row_number
from tallymill.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_CANDIDATE_SEEDS = 64

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def compute_sampling_rates(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    source: str = "source",
) -> DataFrame:
    """Return ``(source, source_size, weight, target, rate)`` for every source, including the null source.

    ``weights`` maps source names to weights, and omitted sources get 0. A plain sequence is assigned
    round-robin to the sources in code point order, nulls last.

    A total of ``budget`` times the sum of all sizes is allocated by weight. Each target is capped at
    ``max_rate`` times its source's size; the excess is redistributed by weight, or dropped if no source
    has capacity left. ``rate`` is the target divided by the size, or 0 if the size is 0. Null sizes
    count as 0, duplicate rows are counted, and empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_rate) < 0:
        raise ValueError(
            "A mix needs weights, and neither they, the budget nor the largest rate may be negative."
        )
    source_sizes = docs.groupBy(col(source).alias("source")).agg(
        coalesce(F.sum(size), lit(0)).alias("source_size")
    )
    sources = _with_weights(materialize(source_sizes, "source-sizes"), weights)

    max_target = col("source_size") * float(max_rate)
    weight = col("weight")
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    target_per_weight, prev_num_capped = 0.0, -1
    while True:
        # Water-filling: the target per unit of weight never decreases, so capped sources stay capped.
        is_capped = (weight > 0) & (max_target <= weight * target_per_weight)
        num_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        target_per_weight = max(
            target_per_weight, (budget * total_size - capped_total) / uncapped_weight
        )
        prev_num_capped = num_capped

    target = least(max_target, weight * target_per_weight)
    rate = when(col("source_size") == 0, 0.0).when(
        target == max_target, float(max_rate)
    )
    rates = sources.withColumns(
        {"target": target, "rate": rate.otherwise(target / col("source_size"))}
    )
    return materialize(rates, "source-rates")


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    source: str = "source",
    key: str | Column = "doc_id",
    num_seeds: int = NUM_CANDIDATE_SEEDS,
) -> DataFrame:
    """Extend :func:`compute_sampling_rates` with each source's ``seed`` and the resulting sampled size, ``taken``.

    The seed is used by :func:`sample_copy_counts`. Sampling variance can make a small source with a few
    long documents miss its target widely, so ``num_seeds`` seeds are evaluated in one aggregation and the
    one closest to the target is kept, with ties going to the lowest seed. This biases a document's
    sampling probability only to the extent that it dominates its source.
    """
    doc_sizes = docs.select(
        col(source).alias("source"),
        _resolve_key_column(docs, key).alias("key"),
        size.alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    rates = compute_sampling_rates(doc_sizes, col("size"), weights, budget, max_rate)
    trials = (
        join_nullable_keys(doc_sizes, rates, ["source"])
        .withColumn("seed", expr(f"explode(sequence(0, {num_seeds - 1}))"))
        .groupBy(*rates.columns, "seed")
        .agg(
            F.sum(
                zeroifnull("size") * _copy_count(col("rate"), col("seed"), col("key"))
            ).alias("taken")
        )
    )
    best_trials = trials.groupBy(rates.columns).agg(
        expr("min(struct(abs(taken - target), seed, taken)) AS closest")
    )
    return materialize(
        best_trials.select(*rates.columns, "closest.seed", "closest.taken"), "mix-plan"
    )


def sample_copy_counts(
    docs: DataFrame,
    rates: DataFrame,
    source: str = "source",
    key: str | Column = "doc_id",
    seed: int = 0,
    output: str = "mix",
) -> DataFrame:
    """Add or replace the ``output`` column with a struct of ``source_size``, ``target`` and ``copies``.

    Each row gets the integer part of its source's rate, plus one copy with probability equal to the
    fractional part. Sampling hashes ``key`` (a column or column name) with the source's seed from ``rates``,
    or with ``seed`` if ``rates`` has no seed column, so it is deterministic across reruns, retries and rows
    with the same key. Sources missing from ``rates`` get no copies, and empty input gives empty output.
    No text leaves the JVM.
    """
    # Nest the rate columns in a struct to avoid name collisions with the document columns.
    temp_col = unused_column_name(docs) + "rate"
    seeded_rates = (
        rates if "seed" in rates.columns else rates.withColumn("seed", lit(seed))
    )
    lookup_df = seeded_rates.select(
        struct("source", "source_size", "target", "rate", "seed").alias(temp_col)
    )
    rate_struct = lookup_df[temp_col]
    copies = coalesce(
        _copy_count(
            rate_struct["rate"], rate_struct["seed"], _resolve_key_column(docs, key)
        ),
        lit(0),
    )
    output_struct = struct(
        rate_struct["source_size"].alias("source_size"),
        rate_struct["target"].alias("target"),
        copies.alias("copies"),
    )
    joined_df = docs.join(
        lookup_df, docs[f"`{source}`"].eqNullSafe(rate_struct["source"]), "left"
    )
    return joined_df.withColumn(output, output_struct).drop(temp_col)


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    source: str = "source",
    key: str | Column = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, the number of times given by :func:`sample_copy_counts`."""
    temp_col = unused_column_name(docs)
    with_counts = sample_copy_counts(docs, rates, source, key, seed, temp_col)
    repeats = array_repeat(lit(0), with_counts[temp_col]["copies"].cast("int"))
    return with_counts.withColumn(temp_col, explode(repeats)).drop(temp_col)


def _resolve_key_column(docs: DataFrame, key: str | Column) -> Column:
    return docs[f"`{key}`"] if isinstance(key, str) else key


def _copy_count(rate: Column, seed: Column, key: Column) -> Column:
    uniform_sample = shiftrightunsigned(xxhash64(seed, key), 11) / 2.0**53
    return floor(rate) + (uniform_sample < rate - floor(rate)).cast("int")


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        weight_map = create_map(
            *(lit(item) for pair in named_weights.items() for item in pair)
        ).cast("map<string, double>")
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            try_element_at(weight_map, "source")
        )
        return source_sizes.withColumn("weight", coalesce(weight, lit(0.0)))
    numbered_sources = add_global_row_number(
        source_sizes, [asc_nulls_last("source")], "number"
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered_sources.withColumn(
        "weight", get(lit([float(value) for value in weights]), weight_index)
    ).drop("number")
