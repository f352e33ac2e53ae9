"""The freight results in plain DuckDB SQL. The tests compare each query with its statement."""

from tallymill.plans.freight.sentences import FIELDS, SENTENCE_PATTERN

_FIELD_EXPRESSIONS = ", ".join(
    f"regexp_extract(text, '{SENTENCE_PATTERN}', {group}) AS {name}"
    for group, name in enumerate(FIELDS, 1)
)

EXTRACTED_FIELDS = f"SELECT {_FIELD_EXPRESSIONS} FROM transfer_cost_text"

QUOTES_CTE = rf"""
    checked AS MATERIALIZED (
        SELECT week, departure_zipcode, arrival_zipcode, nullif(trim(vendor, ' '), '') AS vendor,
               CASE WHEN regexp_full_match(week, '\d{{4}}-\d\d-\d\d') AND week >= '0001'
                    THEN try_cast(week AS date) END AS quote_date,
               CASE WHEN regexp_full_match(cost, '\$\d[\d,]{{0,11}}(\.\d\d)?')
                    THEN nullif(try_cast(replace(cost[2:], ',', '') AS decimal(18, 2)), 0) END AS cost_per_ton
        FROM ({EXTRACTED_FIELDS})),
    quotes AS (
        SELECT *, date_trunc('week', quote_date)::date AS week_start FROM checked WHERE cost_per_ton IS NOT NULL),
    offers AS (
        SELECT departure_zipcode, arrival_zipcode, week_start, vendor, min(cost_per_ton) AS offer
        FROM quotes WHERE week_start IS NOT NULL AND vendor IS NOT NULL GROUP BY ALL)"""

OUTPUTS_READ_BACK = f"""
    SELECT 'json' AS file_format, * FROM ({EXTRACTED_FIELDS})
    UNION ALL SELECT 'csv', nullif(trim(COLUMNS(*), ' ' || chr(9)), '') FROM ({EXTRACTED_FIELDS})"""

LINE_STATUSES = f"""
    WITH {QUOTES_CTE}
    SELECT CASE WHEN week = '' THEN 'unmatched' WHEN cost_per_ton IS NULL THEN 'bad_cost' ELSE 'ok' END AS status,
           nullif(week, '') AS week, quote_date, nullif(departure_zipcode, '') AS departure_zipcode,
           nullif(arrival_zipcode, '') AS arrival_zipcode, cost_per_ton, vendor
    FROM checked"""

LANE_STATS = f"""
    WITH {QUOTES_CTE}
    SELECT departure_zipcode, arrival_zipcode, count(*) AS quotes, count(DISTINCT vendor) AS vendors,
           min(cost_per_ton) AS min_cost, max(cost_per_ton) AS max_cost,
           avg(cost_per_ton::double) AS avg_cost, median(cost_per_ton::double) AS median_cost
    FROM quotes GROUP BY ALL"""

OUTLIER_QUOTES = f"""
    WITH {QUOTES_CTE}
    SELECT week, quote_date, departure_zipcode, arrival_zipcode, cost_per_ton, vendor, count(*) AS copies,
           median_cost, cost_per_ton::double / median_cost AS cost_ratio
    FROM (SELECT *, median(cost_per_ton::double) OVER lane AS median_cost FROM quotes
          WINDOW lane AS (PARTITION BY departure_zipcode, arrival_zipcode) QUALIFY count(*) OVER lane >= 5)
    WHERE cost_ratio NOT BETWEEN 1 / 5 AND 5 GROUP BY ALL"""

CHEAPEST_VENDORS = f"""
    WITH {QUOTES_CTE}
    SELECT departure_zipcode, arrival_zipcode, week_start, first(vendor ORDER BY offer, vendor) AS vendor,
           min(offer) AS best_cost, list(offer ORDER BY offer)[2] AS rival_cost
    FROM offers GROUP BY departure_zipcode, arrival_zipcode, week_start"""

WEEKLY_CHANGE = f"""
    WITH {QUOTES_CTE}
    SELECT *, lag(week_start) OVER lane AS previous_week,
           best_cost::double / (lag(best_cost) OVER lane)::double AS cost_ratio
    FROM (SELECT departure_zipcode, arrival_zipcode, week_start, min(cost_per_ton) AS best_cost
          FROM quotes WHERE week_start IS NOT NULL GROUP BY ALL)
    WINDOW lane AS (PARTITION BY departure_zipcode, arrival_zipcode ORDER BY week_start)"""

PRICE_INDEX = f"""
    WITH {QUOTES_CTE}
    SELECT vendor, count(*) AS contests, count(*) FILTER (offer = lowest) AS wins,
           median(offer::double / lowest::double) AS price_index
    FROM (SELECT *, min(offer) OVER contest AS lowest FROM offers
          WINDOW contest AS (PARTITION BY departure_zipcode, arrival_zipcode, week_start)
          QUALIFY count(*) OVER contest > 1)
    GROUP BY vendor"""

CHEAPEST_RETURN_QUOTES = f"""
    WITH {QUOTES_CTE}, dated AS MATERIALIZED (
        SELECT row_number() OVER () AS line, quote_date, departure_zipcode, arrival_zipcode,
               coalesce(vendor, '') AS vendor, cost_per_ton
        FROM quotes WHERE quote_date IS NOT NULL)
    SELECT o.quote_date, o.departure_zipcode, o.arrival_zipcode, o.vendor, o.cost_per_ton,
           count(b.line) AS return_quotes,
           first(b.quote_date ORDER BY b.cost_per_ton, b.quote_date) AS return_date,
           first(b.vendor ORDER BY b.cost_per_ton, b.quote_date, b.vendor) AS return_vendor,
           min(b.cost_per_ton) AS return_cost
    FROM dated o LEFT JOIN dated b
        ON b.departure_zipcode = o.arrival_zipcode AND b.arrival_zipcode = o.departure_zipcode
        AND b.departure_zipcode != o.departure_zipcode AND b.quote_date BETWEEN o.quote_date AND o.quote_date + 14
    GROUP BY o.line, o.quote_date, o.departure_zipcode, o.arrival_zipcode, o.vendor, o.cost_per_ton"""

PRICE_PERIODS = f"""
    WITH {QUOTES_CTE}, prices AS (
        SELECT departure_zipcode, arrival_zipcode, vendor, quote_date, min(cost_per_ton) AS price
        FROM quotes WHERE quote_date IS NOT NULL AND vendor IS NOT NULL GROUP BY ALL),
    changes AS (
        FROM prices WINDOW own AS (PARTITION BY departure_zipcode, arrival_zipcode, vendor ORDER BY quote_date)
        QUALIFY price IS DISTINCT FROM lag(price) OVER own)
    SELECT departure_zipcode, arrival_zipcode, vendor, quote_date AS valid_from,
           lead(quote_date) OVER own AS valid_to, price AS cost_per_ton
    FROM changes WINDOW own AS (PARTITION BY departure_zipcode, arrival_zipcode, vendor ORDER BY quote_date)"""

UNDERCUT_PERIODS = f"""
    WITH periods AS MATERIALIZED ({PRICE_PERIODS})
    SELECT own.*, count(DISTINCT rival.vendor) AS cheaper_rivals,
           min(greatest(own.valid_from, rival.valid_from)) FILTER (rival.vendor IS NOT NULL) AS undercut_from,
           first(rival.vendor ORDER BY rival.cost_per_ton, rival.vendor) AS best_rival,
           min(rival.cost_per_ton) AS best_rival_cost
    FROM periods own LEFT JOIN periods rival
        ON rival.departure_zipcode = own.departure_zipcode AND rival.arrival_zipcode = own.arrival_zipcode
        AND rival.cost_per_ton < own.cost_per_ton
        AND rival.valid_from < coalesce(own.valid_to, 'infinity')
        AND own.valid_from < coalesce(rival.valid_to, 'infinity')
    GROUP BY ALL"""
