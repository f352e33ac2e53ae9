"""The order results in plain DuckDB SQL. The tests compare each query with its statement."""

from tallymill.sources.duckdb_sql import as_float, csv_fields, is_number

_CSV_ORDERS = f"""(
    SELECT f[1] AS cust_id, f[2] AS item_id, {as_float("f[3]")} AS amount_spent
    FROM {csv_fields("customer_orders_csv")})"""

SPEND_MEASURES = """sum(amount_spent::double) AS total_spent, max(amount_spent) AS max_spent,
    avg(amount_spent::double) AS avg_spent"""

CSV_SPEND_TOTALS = f"SELECT cust_id, sum(amount_spent::double) AS total_spent FROM {_CSV_ORDERS} GROUP BY ALL"

CSV_SPEND_STATS = f"SELECT cust_id, {SPEND_MEASURES} FROM {_CSV_ORDERS} GROUP BY ALL"

ARCHIVED_SPEND_STATS = (
    f"SELECT cust_id, {SPEND_MEASURES} FROM customer_orders GROUP BY ALL"
)

REFRESHED_SPEND_STATS = f"""
    SELECT cust_id, count(*) AS order_rows, {SPEND_MEASURES}
    FROM (FROM customer_orders UNION ALL FROM {_CSV_ORDERS}) GROUP BY ALL"""

LINE_VERDICTS = f"""
    SELECT file_name, line_no,
           CASE WHEN len(f) != 3 THEN 'field_count' WHEN NOT {is_number("f[3]")} THEN 'bad_amount'
                ELSE 'ok' END AS status,
           if(status = 'ok', f[1], NULL) AS cust_id,
           if(status = 'ok', f[2], NULL) AS item_id,
           if(status = 'ok', {as_float("f[3]")}, NULL) AS amount_spent
    FROM {csv_fields("customer_orders_csv")}"""

SPEND_RANKING = """
    SELECT cust_id, total_spent, row_number() OVER ranking AS place,
           (sum(total_spent) OVER ranking)::decimal(28, 2) AS running_total,
           (1 + 10 * (row_number() OVER ranking - 1) // count(*) OVER ())::integer AS decile
    FROM (SELECT cust_id, (sum(round(amount_spent::double * 100)::bigint) * 0.01)::decimal(28, 2) AS total_spent
          FROM customer_orders
          WHERE cust_id IS NOT NULL AND isfinite(amount_spent) AND abs(amount_spent) <= 1000000 GROUP BY ALL)
    WINDOW ranking AS (ORDER BY total_spent DESC, cust_id)"""

ITEM_STATS = """
    SELECT item_id, count(*) AS order_rows, count(DISTINCT cust_id) AS buyers,
           count(DISTINCT cust_id) FILTER (own_rows > 1) AS repeat_buyers,
           count(*) FILTER (amount_spent < 0) AS refund_rows,
           sum(amount_spent::double) FILTER (isfinite(amount_spent)) AS total_spent,
           avg(amount_spent::double) FILTER (isfinite(amount_spent)) AS avg_spent
    FROM (SELECT *, count(*) OVER (PARTITION BY item_id, cust_id) AS own_rows FROM customer_orders)
    GROUP BY item_id"""

BOUGHT_TOGETHER = """
    WITH bought AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers
        FROM (SELECT DISTINCT cust_id, item_id FROM customer_orders
              WHERE cust_id IS NOT NULL AND item_id IS NOT NULL))
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS shared_buyers,
           count(*)::double * (SELECT count(DISTINCT cust_id) FROM bought) / (a.buyers * b.buyers) AS lift
    FROM bought a JOIN bought b ON a.cust_id = b.cust_id AND a.item_id < b.item_id
    GROUP BY a.item_id, b.item_id, a.buyers, b.buyers HAVING count(*) >= 3"""

ID_VARIANTS = """
    SELECT cust_id, first(cust_id) OVER spellings AS main_cust_id, order_rows, total_spent
    FROM (SELECT cust_id, count(*) AS order_rows,
                 sum(amount_spent::double) FILTER (isfinite(amount_spent)) AS total_spent
          FROM customer_orders WHERE trim(cust_id, ' ') != '' GROUP BY ALL)
    WINDOW spellings AS (PARTITION BY ltrim(trim(cust_id, ' '), '0') ORDER BY order_rows DESC, cust_id)
    QUALIFY cust_id != main_cust_id"""
