"""The session tables as SQL views, and the reports that are asked in SQL."""

from pyspark.sql import DataFrame

from tallymill.operators.joins import LOOKUP_HINT
from tallymill.plans.sessions.inputs import CHANNEL_TABLE, TIMESTAMP_TABLE

# In both statements, a session that never ends shrinks to a few rows before it is joined.
MONTHLY_USERS_NEWEST_FIRST = f"""
    WITH seen AS (SELECT DISTINCT sessionid, trunc(date(ts), 'month') AS month_start FROM {TIMESTAMP_TABLE})
    SELECT left(seen.month_start, 7) AS month, count(DISTINCT c.userid) AS mau
    FROM {CHANNEL_TABLE} c JOIN seen ON c.sessionid = seen.sessionid
    GROUP BY seen.month_start
    ORDER BY seen.month_start DESC NULLS LAST
"""

USERS_PER_CHANNEL = f"""
    WITH seen AS (SELECT {LOOKUP_HINT} DISTINCT sessionid FROM {TIMESTAMP_TABLE})
    SELECT c.channel AS channel, count(DISTINCT c.userid) AS unique_users
    FROM {CHANNEL_TABLE} c JOIN seen ON c.sessionid = seen.sessionid
    GROUP BY c.channel
    ORDER BY c.channel NULLS FIRST
"""


def ask(channels: DataFrame, timestamps: DataFrame, query: str) -> DataFrame:
    """Publish both tables under their names, replacing earlier views, and run ``query``."""
    channels.createOrReplaceTempView(CHANNEL_TABLE)
    timestamps.createOrReplaceTempView(TIMESTAMP_TABLE)
    return channels.sparkSession.sql(query)
