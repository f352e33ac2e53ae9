"""Reference DuckDB queries that the tests compare with each streaming job's final result."""

from tallymill.plans.freight.duckdb_sql import QUOTES_CTE
from tallymill.plans.orders.duckdb_sql import SPEND_MEASURES
from tallymill.plans.sessions.duckdb_sql import JOINED_CTE
from tallymill.plans.survey.duckdb_sql import MENTIONS
from tallymill.plans.weather.duckdb_sql import CSV_TMIN_READINGS

STATION_MINIMUMS = f"""
    SELECT stationid, count(*) AS readings, min(temperature) AS min_temp FROM ({CSV_TMIN_READINGS}) GROUP BY ALL"""

CUSTOMER_SPEND = f"SELECT cust_id, count(*) AS order_rows, {SPEND_MEASURES} FROM customer_orders GROUP BY ALL"

RATE_CARD = f"""
    WITH {QUOTES_CTE}
    SELECT departure_zipcode, arrival_zipcode, vendor, quote_date, cost_per_ton
    FROM quotes WHERE quote_date IS NOT NULL AND vendor IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY departure_zipcode, arrival_zipcode, vendor
                               ORDER BY quote_date DESC, cost_per_ton) = 1"""

LANGUAGE_RANKINGS = f"""
    SELECT question, (row_number() OVER (PARTITION BY question ORDER BY count(*) DESC, language))::integer AS place,
           language, count(*) AS mentions
    FROM ({MENTIONS}) GROUP BY question, language QUALIFY place <= 50"""

MONTHLY_USERS = f"""
    WITH {JOINED_CTE}
    SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT userid) AS mau
    FROM joined WHERE ts IS NOT NULL GROUP BY ALL"""

HOURLY_SESSIONS = f"""
    WITH {JOINED_CTE}
    SELECT date_trunc('hour', ts) AS hour_start, channel,
           count(DISTINCT sessionid) AS sessions, count(DISTINCT userid) AS users
    FROM joined WHERE ts IS NOT NULL GROUP BY ALL"""

USER_VISITS = f"""
    WITH {JOINED_CTE},
    openings AS (
        SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY userid ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
        FROM (SELECT DISTINCT userid, ts FROM known))
    SELECT userid, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS moments
    FROM (SELECT *, sum(opens::integer) OVER (PARTITION BY userid ORDER BY ts) AS visit FROM openings)
    GROUP BY userid, visit"""
