"""Equi-joins that handle data skew by distributing hot keys across tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.structs import expand_struct
from tallymill.storage.scratch import materialize_and_count

_MAX_COALESCE_PARTITIONS = 10_000_000
# SQL hint equivalent to the coalesce in join_lookup, for aggregates written in SQL.
LOOKUP_HINT = f"/*+ COALESCE({_MAX_COALESCE_PARTITIONS}) */"

JoinKeys = str | Sequence[str] | Mapping[str, str]


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Return a mapping from left to right join key names."""
    return (
        dict(on)
        if isinstance(on, Mapping)
        else {name: name for name in ([on] if isinstance(on, str) else on)}
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be skewed, with ``lookup_df``, which is aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition of ``df`` only if the other side has
    its own shuffle, but an aggregate is already partitioned by its key. The coalesce merges no
    partitions; it hides that partitioning from the planner so the lookup is shuffled or broadcast.
    """
    return df.join(lookup_df.coalesce(_MAX_COALESCE_PARTITIONS), on, how)


def join_nullable_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply :func:`join_lookup` with null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined_df = join_lookup(
        left, right.withColumnsRenamed(right_aliases), condition, how
    )
    return joined_df.drop(*right_aliases.values())


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    rows_per_task: int = 20_000,
    sample_fraction: float = 0.01,
) -> DataFrame:
    """Run an inner, left, right or full equi-join, salting hot keys to spread them across tasks.

    ``on`` names the join keys, or maps left column names to right column names. A key with the same
    name on both sides appears once in the result, as in ``left.join(right, names, how)``.

    AQE cannot split the null-supplying side of an outer join, or either side of a full join. This
    function samples both sides to detect any number of keys with more than ``rows_per_task`` rows.
    Each hot key's rows are split into salt buckets, and its rows on the other side are replicated
    to every bucket. Sampling affects only the partitioning, never the result.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"Unknown join type: {how}")
    key_map = normalize_join_keys(on)
    left_keys = list(key_map)
    right_keys = list(key_map.values())
    if how in ("inner", "right"):
        left = left.filter(~_any_null(left_keys))
    if how in ("inner", "left"):
        right = right.filter(~_any_null(right_keys))

    hot_keys_df, hot_key_count = find_hot_keys(
        left.select(left_keys), right.select(right_keys), rows_per_task, sample_fraction
    )
    if not hot_key_count:
        return _join_on_names(left, right, key_map, how)

    joined_df = _join_on_names(
        _salt_and_replicate(left, left_keys, hot_keys_df, "_left", "_right"),
        _salt_and_replicate(right, right_keys, hot_keys_df, "_right", "_left"),
        {**key_map, "_left_part": "_left_part", "_right_part": "_right_part"},
        how,
    )
    # A row is replicated only if its key was sampled on the other side, so it always has a match.
    # Drop replicas that landed in an empty bucket so they are not reported as unmatched rows.
    return joined_df.filter(
        "(_right_copies IS NOT NULL OR _left_copies = 1) "
        "AND (_left_copies IS NOT NULL OR _right_copies = 1)"
    ).drop("_left_part", "_right_part", "_left_copies", "_right_copies")


def _join_on_names(
    left: DataFrame, right: DataFrame, key_map: Mapping[str, str], how: str
) -> DataFrame:
    aliased_keys = {
        f"_key_{i}": pair
        for i, pair in enumerate(key_map.items())
        if pair[0] != pair[1]
    }
    left, right = (
        df.withColumns({alias: col(pair[side]) for alias, pair in aliased_keys.items()})
        for side, df in enumerate((left, right))
    )
    return left.join(
        right,
        [
            *(
                left_key
                for left_key, right_key in key_map.items()
                if left_key == right_key
            ),
            *aliased_keys,
        ],
        how,
    ).drop(*aliased_keys)


def _any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def find_hot_keys(
    left: DataFrame, right: DataFrame, rows_per_task: int, sample_fraction: float
) -> tuple[DataFrame, int]:
    """Return a materialized table of hot keys with their salt bucket counts per side, and its row count."""
    key_columns = [f"_hot_{i}" for i in range(len(left.columns))]
    left_sample_df, right_sample_df = (
        keys_df.toDF(*key_columns)
        .sample(sample_fraction, seed=1)
        .withColumn("is_left", lit(keys_df is left))
        for keys_df in (left, right)
    )
    sampled_rows_per_task = rows_per_task * sample_fraction
    bucket_counts_df = (
        left_sample_df.union(right_sample_df)
        .groupBy(key_columns)
        .agg(
            expr(
                f"greatest(1, ceil(count_if(is_left) / {sampled_rows_per_task}D)) AS _left_parts"
            ),
            expr(
                f"greatest(1, ceil(count_if(NOT is_left) / {sampled_rows_per_task}D)) AS _right_parts"
            ),
        )
    )
    return materialize_and_count(
        bucket_counts_df.filter("_left_parts > 1 OR _right_parts > 1"), "hot-keys"
    )


def _salt_and_replicate(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame,
    side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row to one salt bucket on its own side and replicate it to all buckets of the other side."""
    # The salt must be deterministic across task retries, so it cannot be random. Including the
    # partition ID spreads out duplicate rows.
    salted_df = df.withColumn("_salt", xxhash64(*df.columns, spark_partition_id()))
    # Prevent constant folding of literal keys, which would leave the next join without a join key.
    probe_columns = [f"_probe_{i}" for i in range(len(keys))]
    probe_df = salted_df.select(
        "*",
        expand_struct(
            struct(*(col(key).alias(probe) for key, probe in zip(keys, probe_columns)))
        ),
    )
    # If there are too many hot keys to broadcast, AQE splits the left side of this join.
    joined_df = probe_df.join(
        hot_keys_df,
        [
            probe_df[probe].eqNullSafe(hot_keys_df[name])
            for probe, name in zip(probe_columns, hot_keys_df.columns)
        ],
        "left",
    )
    # Null keys never match, so their rows are salted but not replicated.
    replica_count = when(_any_null(keys), 1).otherwise(
        coalesce(f"{other_side}_parts", lit(1))
    )
    return (
        joined_df.withColumns(
            {
                f"{side}_part": expr(f"pmod(_salt, coalesce({side}_parts, 1))"),
                f"{side}_copies": replica_count,
            }
        )
        .drop("_salt", *probe_columns, *hot_keys_df.columns)
        .withColumn(
            f"{other_side}_part", expr(f"explode(sequence(0L, {side}_copies - 1))")
        )
    )
