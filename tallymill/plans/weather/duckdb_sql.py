"""The weather results in plain DuckDB SQL. The tests compare each query with its statement."""

from tallymill.sources.duckdb_sql import as_float, as_int, csv_fields

PARSED_READINGS_CTE = f"""delivered AS (
    SELECT file_name, line_no, f[1] AS stationid, {as_int("f[2]")} AS obs_date,
           f[3] AS measure_type, {as_float("f[4]")} AS temperature
    FROM {csv_fields("weather_csv")})"""

_DAILY_CTES = """
    dated AS (
        SELECT * FROM (
            SELECT *, try_strptime(obs_date::varchar, '%Y%m%d')::date AS obs_day
            FROM weather_readings WHERE obs_date BETWEEN 10000101 AND 99991231)
        WHERE stationid IS NOT NULL AND strftime(obs_day, '%Y%m%d') = obs_date::varchar),
    days AS (
        SELECT stationid, obs_day,
               min(temperature) FILTER (measure_type = 'TMIN') AS low,
               max(temperature) FILTER (measure_type = 'TMAX') AS high
        FROM dated WHERE isfinite(temperature) AND abs(temperature) <= 150 AND measure_type IN ('TMIN', 'TMAX')
        GROUP BY ALL),
    lows AS (SELECT stationid, obs_day, low FROM days WHERE low IS NOT NULL)"""

PARSED_READINGS = f"WITH {PARSED_READINGS_CTE} SELECT stationid, obs_date, measure_type, temperature FROM delivered"

SELECTED_FIELDS = f"""
    SELECT f[1] AS stationid, {as_int("f[2]")} AS obs_date, f[7] AS source_flag, f[8] AS obs_time
    FROM {csv_fields("weather_csv")}"""

CSV_TMIN_READINGS = f"WITH {PARSED_READINGS_CTE} SELECT stationid, temperature FROM delivered WHERE measure_type = 'TMIN'"

CSV_STATION_MINIMUMS = f"SELECT stationid, min(temperature) AS min_temp FROM ({CSV_TMIN_READINGS}) GROUP BY ALL"

ARCHIVE_MINIMUMS_REPORT = """
    SELECT stationid, min_temp,
           CASE WHEN isfinite(min_temp)
                THEN stationid || chr(9) || printf('%.2f', min_temp::double) || 'F' END AS report_line
    FROM (SELECT stationid, min(temperature) AS min_temp
          FROM weather_readings WHERE measure_type = 'TMIN' GROUP BY ALL)"""

MERGED_ARCHIVE = f"""
    WITH {PARSED_READINGS_CTE},
    candidates AS (
        SELECT *, 'delivery' AS origin FROM delivered
        UNION ALL BY NAME SELECT *, 'archive' AS origin FROM weather_readings)
    SELECT stationid, obs_date, measure_type, temperature, origin FROM candidates
    WHERE stationid IS NOT NULL AND obs_date IS NOT NULL AND measure_type IS NOT NULL AND temperature IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stationid, obs_date, measure_type
                               ORDER BY origin DESC, file_name DESC, line_no DESC, temperature) = 1"""

DATA_QUALITY = """
    SELECT stationid, count(*) AS readings, count(*) FILTER (NOT assigned) AS unassigned,
           count(*) FILTER (assigned AND NOT coded) AS miscoded, count(*) FILTER (coded AND NOT dated) AS undated,
           count(*) FILTER (dated AND NOT measured) AS missing, count(*) FILTER (measured AND NOT sound) AS implausible,
           count(*) FILTER (sound) AS usable, usable / readings AS usable_share
    FROM (SELECT stationid, stationid IS NOT NULL AS assigned, assigned AND measure_type IN ('TMIN', 'TMAX') AS coded,
                 coded AND (obs_date BETWEEN 10000101 AND 99991231) IS TRUE
                       AND try_strptime(obs_date::varchar, '%Y%m%d') IS NOT NULL AS dated,
                 dated AND isnan(temperature) IS FALSE AS measured, measured AND abs(temperature) <= 150 AS sound
          FROM weather_readings WHERE upper(trim(measure_type, ' ')) IN ('TMIN', 'TMAX'))
    GROUP BY stationid"""

MONTHLY_SUMMARY = f"""
    WITH {_DAILY_CTES}
    SELECT stationid, strftime(obs_day, '%Y-%m') AS month, count(low) AS low_days, count(high) AS high_days,
           min(low) AS min_temp, first(obs_day ORDER BY low, obs_day) FILTER (low IS NOT NULL) AS min_date,
           avg(low::double) AS avg_low, max(high) AS max_temp
    FROM days GROUP BY ALL"""

DAILY_RANGE = f"""
    WITH {_DAILY_CTES}
    SELECT stationid, obs_day, low AS min_temp, high AS max_temp, high::double - low::double AS temp_range
    FROM days WHERE low IS NOT NULL AND high IS NOT NULL"""

COLDEST_STATIONS = f"""
    WITH {_DAILY_CTES}
    SELECT month, (row_number() OVER (PARTITION BY month ORDER BY min_temp, stationid))::integer AS place,
           stationid, min_temp
    FROM (SELECT strftime(obs_day, '%Y-%m') AS month, stationid, min(low) AS min_temp FROM lows GROUP BY ALL)
    QUALIFY place <= 10"""

REPORTING_GAPS = f"""
    WITH {_DAILY_CTES}, reported AS (SELECT DISTINCT stationid, obs_day FROM dated)
    SELECT a.stationid, a.obs_day + 1 AS gap_start, b.obs_day - 1 AS gap_end,
           (b.obs_day - a.obs_day - 1)::integer AS missing_days
    FROM reported a ASOF JOIN reported b ON a.stationid = b.stationid AND a.obs_day < b.obs_day
    WHERE b.obs_day - a.obs_day > 1"""

FROST_SPELLS = f"""
    WITH {_DAILY_CTES},
    openings AS (
        SELECT *, lag(obs_day) OVER (PARTITION BY stationid ORDER BY obs_day) IS DISTINCT FROM obs_day - 1 AS opens
        FROM lows WHERE low <= 32),
    spells AS (SELECT *, sum(opens::integer) OVER (PARTITION BY stationid ORDER BY obs_day) AS spell FROM openings)
    SELECT stationid, min(obs_day) AS spell_start, max(obs_day) AS spell_end,
           count(*)::integer AS frost_days, min(low) AS min_temp
    FROM spells GROUP BY stationid, spell HAVING count(*) >= 3"""

TEMPERATURE_SPIKES = f"""
    WITH {_DAILY_CTES}
    SELECT *, coalesce(abs(min_temp::double - neighbour_median) > 25, false) AS is_spike FROM (
        SELECT a.stationid, a.obs_day, a.low AS min_temp,
               CASE WHEN count(b.low) >= 3 THEN median(b.low::double) END AS neighbour_median
        FROM lows a LEFT JOIN lows b ON a.stationid = b.stationid AND abs(a.obs_day - b.obs_day) BETWEEN 1 AND 3
        GROUP BY a.stationid, a.obs_day, a.low)"""

MONTHLY_PRECIPITATION = f"""
    WITH {_DAILY_CTES},
    amounts AS (
        SELECT stationid, obs_day, max(temperature) FILTER (measure_type = 'PRCP') AS amount,
               max(temperature) FILTER (measure_type = 'SNOW') AS snow
        FROM dated WHERE measure_type IN ('PRCP', 'SNOW') AND isfinite(temperature) AND temperature >= 0
        GROUP BY ALL)
    SELECT stationid, strftime(obs_day, '%Y-%m') AS month, count(amount) AS measured_days,
           count(*) FILTER (amount > 0) AS wet_days, sum(amount::double) AS total_amount,
           max(amount) AS largest_amount,
           first(obs_day ORDER BY amount DESC, obs_day) FILTER (amount > 0) AS wettest_day,
           count(*) FILTER (snow > 0) AS snow_days
    FROM amounts GROUP BY ALL"""
