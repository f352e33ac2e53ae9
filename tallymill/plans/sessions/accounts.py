"""User accounts: households linked by shared sessions, and a stable user sample (panel) for quick analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, pmod, xxhash64

from tallymill.operators.graphs import connected_components
from tallymill.operators.joins import join_lookup

PANEL_SHARE = 0.1
_PANEL_BUCKETS = 1_000_000


def find_linked_accounts(channels: DataFrame) -> DataFrame:
    """Assign each user to a group of accounts linked by shared sessions, identified by its smallest user id."""
    group_ids = _resolve_group_ids(channels)
    group_sizes = group_ids.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    users = (
        channels.select("userid")
        .dropna()
        .distinct()
        .join(group_ids, "userid", "left")
        .withColumn("group_id", coalesce("group_id", "userid"))
    )
    return join_lookup(users, group_sizes, "group_id", "left").selectExpr(
        "userid", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def map_users_to_households(channels: DataFrame) -> DataFrame:
    """Replace each ``userid`` in ``channels`` with its group id, so that reports count each household once."""
    return channels.join(_resolve_group_ids(channels), "userid", "left").selectExpr(
        "coalesce(group_id, userid) AS userid", "sessionid", "channel"
    )


def _resolve_group_ids(channels: DataFrame) -> DataFrame:
    """Return ``(userid, group_id)`` for all users except the one with the smallest id in each group.

    Each user of a session is linked to that session's smallest user id, which connects them all with
    one edge per user. Most users share no session and are excluded from the connected components search.
    """
    user_sessions = channels.filter("userid IS NOT NULL")
    shared_sessions = (
        user_sessions.groupBy("sessionid")
        .agg(expr("min(userid) AS target"), expr("max(userid) AS highest"))
        .filter("target < highest")
    )
    edges = join_lookup(user_sessions, shared_sessions, "sessionid").selectExpr(
        "userid AS source", "target"
    )
    return connected_components(edges).toDF("userid", "group_id")


def is_in_panel(fraction: float = PANEL_SHARE, panel_name: str = "panel") -> Column:
    """Return whether a row's user is sampled, based on a deterministic hash of ``panel_name`` and the user id."""
    bucket = pmod(
        xxhash64(lit(panel_name), col("userid").cast("bigint")), _PANEL_BUCKETS
    )
    return isnotnull("userid") & (bucket < round(fraction * _PANEL_BUCKETS))


def build_panel_roster(channels: DataFrame, is_sampled: Column) -> DataFrame:
    """Return every non-null user with their row count and an ``in_panel`` flag."""
    users = (
        channels.filter("userid IS NOT NULL")
        .groupBy("userid")
        .agg(expr("count(*) AS session_rows"))
    )
    return users.withColumn("in_panel", is_sampled)
