"""Co-occurrence counts for pairwise reports.

No task explodes a single row into more than ``TILE_SIZE`` by ``TILE_SIZE`` pairs. Longer arrays and
larger groups are split into tiles that are shuffled across the cluster, and pair counts are
partially aggregated in each task before they are shuffled.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    when,
)

from tallymill.operators.joins import join_lookup, skew_join
from tallymill.storage.scratch import materialize

TILE_SIZE = 256
_BITS_PER_MASK = 63


def count_array_pairs(
    df: DataFrame, first_column: str, second_column: str, tile: int = TILE_SIZE
) -> DataFrame:
    """Count the pairs in the per-row cross product of two array columns, as ``(first, second, count)``.

    Rows with identical arrays are exploded only once.
    """

    def tile_starts_sql(column: str) -> str:
        return f"explode(sequence(1, greatest(size({column}), 1), {tile}))"

    tiles_df = (
        df.selectExpr(f"{first_column} AS firsts", f"{second_column} AS seconds")
        .selectExpr("*", f"{tile_starts_sql('firsts')} AS i")
        .selectExpr(
            f"slice(firsts, i, {tile}) AS firsts",
            "seconds",
            f"{tile_starts_sql('seconds')} AS j",
        )
        .groupBy("firsts", expr(f"slice(seconds, j, {tile}) AS seconds"))
        .count()
    )
    return (
        tiles_df.selectExpr("explode(firsts) AS first", "seconds", "count")
        .selectExpr("first", "explode(seconds) AS second", "count")
        .groupBy("first", "second")
        .agg(expr("sum(count) AS count"))
    )


def count_cooccurrences(
    memberships_df: DataFrame,
    group_column: str,
    member_column: str,
    at_least: int = 1,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return the pairs of members that co-occur in ``at_least`` or more groups.

    ``memberships_df`` must be a materialized table of distinct, non-null rows. The result contains
    the pair (``first`` < ``second``), its co-occurrence count (``shared``), each member's group count
    (``first_groups`` and ``second_groups``), and the total group count (``all_groups``).

    When ``at_least`` is above 1, up to 63 of the largest groups are not expanded into pairs.
    Membership in these groups is stored as a bitmask per member, and the mask overlap is added to the
    pair counts from the other groups. To find pairs that occur only in the masked groups, members are
    grouped by mask, and only masks that share enough bits are paired.
    """
    df = memberships_df.selectExpr(
        f"{group_column} AS grp", f"{member_column} AS member"
    )
    observation = Observation()
    group_sizes_df = (
        df.groupBy("grp").count().observe(observation, expr("count(*) AS groups"))
    )
    large_groups_df = materialize(
        group_sizes_df.filter(f"count > {tile}"), "large-groups"
    )
    masked_groups = []
    if at_least > 1:
        largest_groups = large_groups_df.orderBy(desc("count")).take(_BITS_PER_MASK)
        masked_groups = [row.grp for row in largest_groups]

    members_df = (
        df.groupBy("member")
        .agg(
            expr("count(*) AS groups"),
            bit_or(_encode_group_bit(masked_groups)).alias("mask"),
        )
        .filter(f"groups >= {at_least}")
    )
    if len(masked_groups) >= at_least:
        members_df = materialize(members_df, "members")
    unmasked_df = df.filter(~col("grp").isin(masked_groups)) if masked_groups else df
    if at_least > 1:
        unmasked_df = join_lookup(unmasked_df, members_df, "member", "left_semi")

    pairs_df = _generate_tiled_pairs(unmasked_df, large_groups_df, tile).filter(
        f"count >= {at_least - len(masked_groups)}"
    )
    if len(masked_groups) >= at_least:
        pairs_df = pairs_df.union(_generate_bitmask_pairs(members_df, at_least, tile))
        pairs_df = pairs_df.groupBy("first", "second").agg(expr("sum(count) AS count"))
    for side in ("first", "second"):
        pairs_df = join_lookup(
            pairs_df, members_df.toDF(side, f"{side}_groups", f"{side}_mask"), side
        )
    return pairs_df.selectExpr(
        "first",
        "second",
        "count + bit_count(first_mask & second_mask) AS shared",
        "first_groups",
        "second_groups",
        f"{observation.get['groups']}L AS all_groups",
    ).filter(f"shared >= {at_least}")


def _generate_bitmask_pairs(
    members_df: DataFrame, at_least: int, tile: int
) -> DataFrame:
    """Return ``(first, second, 0)`` for member pairs whose masks share ``at_least`` or more bits."""
    members_df = members_df.filter(bit_count("mask") >= at_least).select(
        "member", "mask"
    )
    masks_df = materialize(members_df.select("mask").distinct(), "classes")
    bits_df = masks_df.selectExpr(
        f"explode(sequence(0, {_BITS_PER_MASK - 1})) AS grp", "mask AS member"
    )
    bits_df = bits_df.filter("bit_get(member, grp) = 1")
    mask_pairs_df = _generate_tiled_pairs(
        bits_df, bits_df.groupBy("grp").count(), tile
    ).filter(f"count >= {at_least}")
    mask_pairs_df = mask_pairs_df.selectExpr("first AS mask", "second AS other").union(
        masks_df.selectExpr("mask", "mask AS other")
    )
    probe_df = materialize(
        mask_pairs_df.join(members_df, "mask").toDF("own", "mask", "one"),
        "class-members",
    )
    return (
        skew_join(probe_df, members_df, "mask", rows_per_task=tile, sample_fraction=1.0)
        .filter("own != mask OR one < member")
        .selectExpr(
            "least(one, member) AS first",
            "greatest(one, member) AS second",
            "0L AS count",
        )
    )


def _encode_group_bit(groups: list) -> Column:
    bit_exprs = [
        when(col("grp") == group, 1 << bit) for bit, group in enumerate(groups)
    ]
    return coalesce(*bit_exprs, lit(0)).cast("bigint")


def _generate_tiled_pairs(
    df: DataFrame, large_groups_df: DataFrame, tile: int
) -> DataFrame:
    """Count member pairs within groups, hashing large groups into blocks with one tile per pair of blocks."""
    tiles_df = (
        df.join(large_groups_df, "grp", "left")
        .selectExpr("grp", "member", f"coalesce(ceil(count / {tile}), 1) AS blocks")
        .selectExpr(
            "grp",
            "member",
            "pmod(xxhash64(member), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        # Otherwise groupBy would reuse the join's partitioning and keep a group's tiles in one task.
        .repartition("grp", "low", "high")
        .groupBy("grp", "low", "high")
        .agg(
            expr("collect_list(if(block <= other, member, NULL)) AS lows"),
            expr("collect_list(if(block > other, member, NULL)) AS highs"),
        )
    )
    return (
        tiles_df.selectExpr(
            "low = high AS same", "lows", "highs", "explode(lows) AS one"
        )
        .selectExpr("same", "one", "explode(if(same, lows, highs)) AS another")
        .filter("NOT same OR one < another")
        .groupBy(
            expr("least(one, another) AS first"),
            expr("greatest(one, another) AS second"),
        )
        .count()
    )
