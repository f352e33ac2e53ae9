"""Funnel analysis over an ordered sequence of channels within a conversion window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, isnotnull, lit

from tallymill.operators.joins import skew_join
from tallymill.operators.range_joins import JoinLayout, as_of_join
from tallymill.storage.scratch import materialize

STAGES = ("social", "search_ads", "direct")
CONVERSION_WINDOW_HOURS = 720


def find_furthest_stages(
    channels: DataFrame,
    timestamps: DataFrame,
    stages: Sequence[str] = STAGES,
    conversion_window: timedelta = timedelta(hours=CONVERSION_WINDOW_HOURS),
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Return ``(userid, stage_reached, entered_ts, reached_ts)`` for each user who enters the funnel.

    Each session timestamp is a touchpoint for that session's channel. A path has one touchpoint per
    stage, in stage order with strictly increasing timestamps, and spans at most ``conversion_window``.
    A channel may appear in several stages. Each user's longest path is reported, with ties broken by
    earliest start, then earliest end.

    Every first-stage touchpoint starts a path. Greedily taking the earliest later touchpoint of the
    next stage is optimal, so each stage needs one as-of join rather than all pairs of touchpoints.
    """
    if not stages:
        raise ValueError("A funnel needs at least one channel.")
    sessions = channels.filter(isnotnull("userid") & col("channel").isin(*stages))
    sessions = materialize(
        sessions.select("userid", "sessionid", "channel").distinct(), "funnel-sessions"
    )
    valid_timestamps = timestamps.filter("ts IS NOT NULL").select("sessionid", "ts")
    touchpoints = materialize(
        skew_join(sessions, valid_timestamps, "sessionid").drop("sessionid"), "touches"
    )

    def get_touchpoints(channel: str, ts_alias: str) -> DataFrame:
        return touchpoints.filter(col("channel") == channel).select(
            "userid", col("ts").alias(ts_alias)
        )

    paths = get_touchpoints(stages[0], "entered_ts").selectExpr(
        "*", "entered_ts AS reached_ts", "1 AS stage"
    )
    all_paths = paths
    for stage, channel in enumerate(stages[1:], 2):
        next_touchpoints = get_touchpoints(channel, "next_ts")
        extended_paths = as_of_join(
            paths,
            next_touchpoints,
            "userid",
            "reached_ts",
            "next_ts",
            forward=True,
            strict=True,
            layout=layout,
        )
        within_window = extended_paths.filter(
            col("next_ts") <= col("entered_ts") + lit(conversion_window)
        )
        paths = within_window.selectExpr(
            "userid", "entered_ts", "next_ts AS reached_ts", f"{stage} AS stage"
        )
        paths = materialize(paths, "chains")
        all_paths = all_paths.union(paths)
    best_paths = all_paths.groupBy("userid").agg(
        expr("min(struct(-stage, entered_ts, reached_ts, stage)) AS best")
    )
    return best_paths.selectExpr(
        "userid", "best.stage AS stage_reached", "best.entered_ts", "best.reached_ts"
    )


def count_users_per_stage(
    furthest_stages: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Return ``(stage, channel, users)``, counting users who reach at least each stage. Empty stages count zero."""
    reached_stages = furthest_stages.selectExpr(
        "explode(sequence(1, stage_reached)) AS stage", "1L AS users"
    )
    zero_counts = furthest_stages.sparkSession.range(1, len(stages) + 1).selectExpr(
        "int(id) AS stage", "0L AS users"
    )
    counts = (
        reached_stages.union(zero_counts)
        .groupBy("stage")
        .agg(F.sum("users").alias("users"))
    )
    return counts.select(
        "stage", element_at(lit(list(stages)), col("stage")).alias("channel"), "users"
    )
