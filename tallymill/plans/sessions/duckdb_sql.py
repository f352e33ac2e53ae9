"""The session results in plain DuckDB SQL. The tests compare each query with its statement."""

JOINED_CTE = """
    joined AS (
        SELECT userid, sessionid, channel, ts FROM user_session_channel JOIN session_timestamp USING (sessionid)),
    known AS (FROM joined WHERE userid IS NOT NULL AND ts IS NOT NULL)"""

_USER_MONTHS_CTE = f"{JOINED_CTE}, active AS (SELECT DISTINCT userid, date_trunc('month', ts)::date AS month FROM known)"

_FULL_JOIN_WITH_FLAGS = """
    SELECT userid, coalesce(c.sessionid, t.sessionid) AS sessionid, channel, ts,
           in_channels IS NOT NULL AS has_channel_row, in_timestamps IS NOT NULL AS has_timestamp_row
    FROM (SELECT *, true AS in_channels FROM user_session_channel) c
    FULL JOIN (SELECT *, true AS in_timestamps FROM session_timestamp) t ON c.sessionid = t.sessionid"""

_MONTHLY_USERS = f"""
    WITH {JOINED_CTE} SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT userid) AS mau FROM joined GROUP BY ALL"""

MONTHLY_USERS_OLDEST_FIRST = f"{_MONTHLY_USERS} ORDER BY month NULLS FIRST"

MONTHLY_USERS_NEWEST_FIRST = f"{_MONTHLY_USERS} ORDER BY month DESC NULLS LAST"

USERS_PER_CHANNEL = f"""
    WITH {JOINED_CTE}
    SELECT channel, count(DISTINCT userid) AS unique_users FROM joined GROUP BY ALL ORDER BY channel NULLS FIRST"""

LOG_ROWS_PER_CHANNEL = f"""
    WITH {JOINED_CTE} SELECT channel, count(*) AS count FROM joined GROUP BY ALL ORDER BY count DESC, channel NULLS FIRST"""

INNER_JOIN = f"WITH {JOINED_CTE} FROM joined"

LEFT_JOIN = f"SELECT * EXCLUDE (has_channel_row) FROM ({_FULL_JOIN_WITH_FLAGS}) WHERE has_channel_row"

RIGHT_JOIN = f"SELECT * EXCLUDE (has_timestamp_row) FROM ({_FULL_JOIN_WITH_FLAGS}) WHERE has_timestamp_row"

FULL_JOIN = f"""
    SELECT userid, sessionid, channel, ts,
           CASE WHEN has_channel_row AND has_timestamp_row THEN 'both'
                WHEN has_channel_row THEN 'channel_only' ELSE 'timestamp_only' END AS found_in
    FROM ({_FULL_JOIN_WITH_FLAGS})"""

SEMI_JOIN = "FROM user_session_channel SEMI JOIN session_timestamp USING (sessionid)"

ANTI_JOIN = "FROM user_session_channel ANTI JOIN session_timestamp USING (sessionid)"

KEY_AUDIT = """
    WITH ids AS (
        SELECT coalesce(c.sessionid, t.sessionid) AS id, coalesce(m, 0) AS m, coalesce(n, 0) AS n
        FROM (SELECT sessionid, count(*) AS m FROM user_session_channel GROUP BY ALL) c
        FULL JOIN (SELECT sessionid, count(*) AS n FROM session_timestamp GROUP BY ALL) t ON c.sessionid = t.sessionid)
    SELECT if(id IS NULL, 'null_id', ['none', 'one', 'many'][least(m, 2) + 1]) AS channel_side,
           if(id IS NULL, 'null_id', ['none', 'one', 'many'][least(n, 2) + 1]) AS timestamp_side,
           count(id) AS session_ids, sum(m)::bigint AS channel_rows, sum(n)::bigint AS timestamp_rows,
           sum(m * n)::bigint AS joined_rows
    FROM ids GROUP BY ALL"""

NUMBERED_LOG = f"""
    WITH {JOINED_CTE}
    SELECT row_number() OVER (ORDER BY ts NULLS FIRST, sessionid, userid NULLS FIRST, channel NULLS FIRST) AS row_no, *
    FROM joined"""

ID_RANGE = "SELECT row_number() OVER () - 1 AS id FROM session_timestamp"

DAILY_USERS = f"""
    WITH {JOINED_CTE},
    active AS (SELECT DISTINCT userid, ts::date AS day FROM known),
    calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS activity_date FROM active)
    SELECT activity_date, count(DISTINCT userid) FILTER (day = activity_date) AS dau,
           count(DISTINCT userid) FILTER (day > activity_date - 7) AS users_7d,
           count(DISTINCT userid) AS users_30d, dau / nullif(users_30d, 0) AS stickiness
    FROM calendar LEFT JOIN active ON day BETWEEN activity_date - 29 AND activity_date GROUP BY activity_date"""

RETENTION = f"""
    WITH {_USER_MONTHS_CTE},
    cohorts AS (SELECT userid, min(month) AS cohort FROM active GROUP BY ALL),
    followed AS (
        SELECT *, unnest(generate_series(cohort, (SELECT max(month) FROM active), INTERVAL 1 MONTH))::date AS month
        FROM cohorts)
    SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, f.month)::integer AS months_since,
           count(*) AS cohort_users, count(a.userid) AS active_users, active_users / cohort_users AS retention
    FROM followed f LEFT JOIN active a ON a.userid = f.userid AND a.month = f.month GROUP BY 1, 2"""

GROWTH = f"""
    WITH {_USER_MONTHS_CTE},
    calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::date AS month FROM active),
    states AS (
        SELECT c.month, bool_or(a.month = c.month) AS now, bool_or(a.month < c.month) AS ever,
               bool_or(a.month = c.month - INTERVAL 1 MONTH) AS last_month
        FROM calendar c JOIN active a ON a.month <= c.month GROUP BY c.month, a.userid)
    SELECT strftime(month, '%Y-%m') AS month, count(*) FILTER (now) AS mau,
           count(*) FILTER (now AND NOT ever) AS new_users, count(*) FILTER (now AND last_month) AS retained_users,
           count(*) FILTER (now AND ever AND NOT last_month) AS returning_users,
           count(*) FILTER (last_month AND NOT now) AS lost_users
    FROM states GROUP BY 1"""

MONTH_AND_CHANNEL_TOTALS = f"""
    WITH {JOINED_CTE}
    SELECT ['month_channel', 'month', 'channel', 'all'][grouping(month, channel) + 1] AS grain, month, channel,
           count(DISTINCT userid) AS users, count(DISTINCT sessionid) AS sessions
    FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM known)
    GROUP BY CUBE (month, channel) HAVING count(*) > 0"""

ATTRIBUTION = f"""
    WITH {JOINED_CTE}
    SELECT userid, first(channel ORDER BY ts, sessionid, channel) AS first_channel, min(ts) AS first_ts,
           last(channel ORDER BY ts, sessionid, channel) AS last_channel, max(ts) AS last_ts,
           count(DISTINCT sessionid) AS sessions, count(DISTINCT channel) AS channels
    FROM known WHERE channel IS NOT NULL GROUP BY userid"""

TRANSITIONS = f"""
    WITH {JOINED_CTE},
    sessions AS (
        SELECT userid, sessionid, min(ts) AS ts, min(channel) AS channel FROM known
        WHERE channel IS NOT NULL GROUP BY ALL),
    steps AS (
        SELECT channel AS from_channel, lead(channel) OVER (PARTITION BY userid ORDER BY ts, sessionid) AS to_channel
        FROM sessions)
    SELECT from_channel, to_channel, count(*) AS moves,
           count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS move_share
    FROM steps WHERE to_channel IS NOT NULL GROUP BY from_channel, to_channel"""

AUDIENCE_OVERLAP = f"""
    WITH {JOINED_CTE},
    audiences AS (
        SELECT *, count(*) OVER (PARTITION BY channel) AS users
        FROM (SELECT DISTINCT userid, channel FROM joined WHERE userid IS NOT NULL AND channel IS NOT NULL))
    SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared_users,
           count(*) / (a.users + b.users - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.userid = b.userid AND a.channel < b.channel
    GROUP BY a.channel, b.channel, a.users, b.users"""

DURATION_STATS = f"""
    WITH {JOINED_CTE}
    SELECT channel, count(*) AS sessions, count(*) FILTER (seconds = 0) AS bounces, avg(seconds) AS avg_seconds,
           median(seconds) AS median_seconds, max(seconds) AS max_seconds
    FROM (SELECT channel, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
          FROM joined WHERE ts IS NOT NULL GROUP BY sessionid, channel)
    GROUP BY channel"""

LINKED_ACCOUNTS = """
    WITH RECURSIVE listed AS (SELECT DISTINCT userid, sessionid FROM user_session_channel WHERE userid IS NOT NULL),
    links AS MATERIALIZED (
        SELECT DISTINCT a.userid, b.userid AS other FROM listed a JOIN listed b USING (sessionid)
        WHERE a.userid != b.userid),
    reached(userid, origin) AS (
        SELECT DISTINCT userid, userid FROM listed
        UNION SELECT other, origin FROM reached JOIN links USING (userid) WHERE origin < other)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT userid, min(origin) AS group_id FROM reached GROUP BY userid)"""

MONTHLY_HOUSEHOLDS = f"""
    WITH {JOINED_CTE}
    SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT group_id) AS households
    FROM joined LEFT JOIN ({LINKED_ACCOUNTS}) USING (userid) GROUP BY ALL"""

LOG_WITH_MONTHS = """
    SELECT userid, sessionid, channel, ts, strftime(ts, '%Y-%m') AS month
    FROM user_session_channel JOIN session_timestamp USING (sessionid)"""

DAILY_PEAKS = """
    WITH spans AS (
        SELECT min(ts) AS opened, max(ts) AS closed FROM session_timestamp
        WHERE sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY sessionid),
    days AS (SELECT *, unnest(generate_series(opened::date, closed::date, INTERVAL 1 DAY)) AS midnight FROM spans),
    instants AS (SELECT midnight, greatest(opened, midnight) AS instant, count(*) AS sessions FROM days GROUP BY ALL),
    levels AS (
        SELECT midnight, instant, sessions, count(*) AS level
        FROM instants JOIN days USING (midnight) WHERE instant BETWEEN opened AND closed GROUP BY ALL)
    SELECT midnight::date AS day, sum(sessions)::bigint AS open_sessions, max(level) AS peak_sessions,
           first(instant ORDER BY level DESC, instant) AS peak_ts
    FROM levels GROUP BY midnight"""

CONCURRENT_SESSIONS = """
    WITH spans AS (
        SELECT userid, sessionid, min(ts) AS session_start, max(ts) AS session_end
        FROM (SELECT DISTINCT userid, sessionid FROM user_session_channel) JOIN session_timestamp USING (sessionid)
        WHERE userid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
    SELECT own.*, count(other.sessionid) AS parallel_sessions
    FROM spans own LEFT JOIN spans other
        ON other.userid = own.userid AND other.sessionid != own.sessionid
        AND other.session_start <= own.session_end AND own.session_start <= other.session_end
    GROUP BY ALL"""

AD_FOLLOW_UPS = """
    WITH starts AS (SELECT sessionid, min(ts) AS start FROM session_timestamp GROUP BY ALL),
    listed AS (FROM user_session_channel LEFT JOIN starts USING (sessionid)),
    ads AS (SELECT DISTINCT userid, sessionid, start, true AS present FROM listed WHERE channel = 'search_ads'),
    unpaid AS (
        SELECT DISTINCT userid, sessionid, start, true AS present FROM listed WHERE channel IN ('organic', 'direct')),
    periods AS (
        SELECT *, least(start + INTERVAL 168 HOUR,
                        (SELECT min(n.start) FROM ads n WHERE n.userid = a.userid AND n.start > a.start)) AS until
        FROM ads a)
    SELECT coalesce(a.userid, u.userid) AS userid, a.sessionid AS ad_sessionid, a.start AS ad_start,
           u.sessionid AS unpaid_sessionid, u.start AS unpaid_start,
           CASE WHEN u.present IS NULL THEN 'ad_only' WHEN a.present IS NULL THEN 'unpaid_only' ELSE 'both' END
               AS found_in
    FROM periods a FULL JOIN unpaid u
        ON a.userid = u.userid AND u.start >= a.start AND u.start < until AND a.sessionid != u.sessionid"""

FURTHEST_FUNNEL_STAGES = f"""
    WITH {JOINED_CTE},
    touches AS (SELECT DISTINCT userid, channel, ts FROM known),
    ones AS (SELECT userid, 1 AS stage, ts AS entered, ts AS reached FROM touches WHERE channel = 'social'),
    twos AS (
        SELECT userid, 2 AS stage, entered, min(ts) AS reached FROM ones JOIN touches USING (userid)
        WHERE channel = 'search_ads' AND ts > ones.reached AND ts <= entered + INTERVAL 720 HOUR GROUP BY ALL),
    threes AS (
        SELECT userid, 3 AS stage, entered, min(ts) AS reached FROM twos JOIN touches USING (userid)
        WHERE channel = 'direct' AND ts > twos.reached AND ts <= entered + INTERVAL 720 HOUR GROUP BY ALL)
    SELECT userid, stage AS stage_reached, entered AS entered_ts, reached AS reached_ts
    FROM (FROM ones UNION ALL FROM twos UNION ALL FROM threes)
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY stage DESC, entered) = 1"""
