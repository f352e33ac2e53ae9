"""Attribution of unpaid sessions to the preceding ad session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from tallymill.operators.joins import join_lookup
from tallymill.operators.range_joins import (
    BandCondition,
    JoinCondition,
    as_of_join,
    conditional_join,
    normalize_join_type,
)
from tallymill.storage.scratch import materialize, write_and_reload

AD_CHANNELS = ["search_ads"]
UNPAID_CHANNELS = ["organic", "direct"]
ATTRIBUTION_WINDOW_HOURS = 168
AD_COLUMNS = ["userid", "ad_sessionid", "ad_start"]


def build_attribution_condition(hours: int = ATTRIBUTION_WINDOW_HOURS) -> BandCondition:
    """Build a join condition for other sessions starting less than ``hours`` after an ad and before the user's next ad."""
    window_end = f"least(ad_start + make_dt_interval(0, {hours}), next_ad_start)"
    return BandCondition(
        "unpaid_start",
        "ad_start",
        window_end,
        "ad_sessionid != unpaid_sessionid",
        include_end=False,
    )


def get_ad_and_unpaid_sessions(
    channels: DataFrame, timestamps: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``(userid, ad_sessionid, ad_start, next_ad_start)`` and ``(userid, unpaid_sessionid, unpaid_start)``.

    Rows are deduplicated by user and session, including null IDs, and a session may appear in both
    outputs. A session's start is its earliest timestamp, or null if it has none. ``next_ad_start`` is
    the start of the user's next strictly later ad session.
    """
    channels_by_flag = {"is_ad": AD_CHANNELS, "is_unpaid": UNPAID_CHANNELS}
    flagged_sessions = (
        channels.filter(col("channel").isin(AD_CHANNELS + UNPAID_CHANNELS))
        .groupBy("userid", "sessionid")
        .agg(
            *(
                bool_or(col("channel").isin(names)).alias(flag)
                for flag, names in channels_by_flag.items()
            )
        )
    )
    session_starts = timestamps.groupBy("sessionid").agg(F.min("ts").alias("start"))
    sessions = materialize(
        join_lookup(flagged_sessions, session_starts, "sessionid", "left"),
        "session-starts",
    )
    ads, unpaid = (
        sessions.filter(flag).select("userid", "sessionid", "start")
        for flag in channels_by_flag
    )
    next_ads = ads.selectExpr("userid", "start AS next_ad_start")
    ads = as_of_join(
        ads.toDF(*AD_COLUMNS),
        next_ads,
        "userid",
        "ad_start",
        "next_ad_start",
        forward=True,
        strict=True,
    )
    return materialize(ads, "ad-sessions"), unpaid.toDF(
        "userid", "unpaid_sessionid", "unpaid_start"
    )


def attribute_follow_ups(
    channels: DataFrame,
    timestamps: DataFrame,
    output_dir: str,
    condition: JoinCondition = build_attribution_condition(),
    how: str = "outer",
) -> DataFrame:
    """Join each user's ad sessions (left) to their unpaid sessions (right) on ``condition``.

    The condition may reference any column from :func:`get_ad_and_unpaid_sessions`. ``found_in`` is
    ``both``, ``ad_only`` or ``unpaid_only``; a ``semi`` or ``anti`` join returns only ``AD_COLUMNS``.
    Every join type overwrites the ``followed_ads`` and ``unfollowed_ads`` tables, which together
    contain each ad session exactly once.
    """
    how = normalize_join_type(how)
    ads, unpaid = get_ad_and_unpaid_sessions(channels, timestamps)

    def write_ad_tables(matched_ads: DataFrame) -> dict[str, DataFrame]:
        matched_ads = write_and_reload(
            matched_ads.select(AD_COLUMNS).distinct(), f"{output_dir}/followed_ads"
        )
        unmatched_ads = write_and_reload(
            ads.select(AD_COLUMNS).subtract(matched_ads), f"{output_dir}/unfollowed_ads"
        )
        return {"semi": matched_ads, "anti": unmatched_ads}

    if how in ("semi", "anti"):
        return write_ad_tables(
            conditional_join(ads, unpaid, "userid", condition, "semi")
        )[how]
    flagged_inputs = ads.withColumn("is_ad", lit(True)), unpaid.withColumn(
        "is_unpaid", lit(True)
    )
    found_in = "CASE WHEN is_ad AND is_unpaid THEN 'both' WHEN is_ad THEN 'ad_only' ELSE 'unpaid_only' END AS found_in"
    joined = conditional_join(*flagged_inputs, "userid", condition, how)
    joined = materialize(
        joined.selectExpr(*AD_COLUMNS, "unpaid_sessionid", "unpaid_start", found_in),
        "follow-ups",
    )
    write_ad_tables(joined.filter("found_in = 'both'"))
    return joined
