"""Reference SQL (DuckDB dialect) for report, governance, export and store-row jobs."""

from pulpline.plans.retail_sql import MEMBERS_CTE

GROUP_FLAG_SQL = f"""
WITH {MEMBERS_CTE},
groups AS (SELECT DISTINCT 'ANALYST_' || country_filter AS g FROM analyst_grants
           WHERE analyst_email = 'blake.noor@analytics.example')
SELECT m.id, m.country, coalesce(('ANALYST_' || m.country) IN (SELECT g FROM groups), false) AS in_group
FROM members m
"""

ROW_FILTER_SQL = f"""
WITH {MEMBERS_CTE}
SELECT id, creation_date, customer_firstname, customer_lastname, country, customer_email, address, gender, age_group
FROM members m
WHERE m.country IN (SELECT country_filter FROM analyst_grants WHERE analyst_email = 'casey.orrin@analytics.example')
"""

MASKED_VIEW_SQL = f"""
WITH {MEMBERS_CTE}
SELECT m.id, m.creation_date, m.country, m.gender, m.age_group,
       CASE WHEN g.gdpr_filter = 1 THEN sha1(m.customer_firstname) ELSE m.customer_firstname END AS customer_firstname,
       CASE WHEN g.gdpr_filter = 1 THEN sha1(m.customer_lastname) ELSE m.customer_lastname END AS customer_lastname,
       CASE WHEN g.gdpr_filter = 1 THEN sha1(m.customer_email) ELSE m.customer_email END AS customer_email
FROM members m JOIN analyst_grants g ON m.country = g.country_filter
WHERE g.analyst_email = 'blake.noor@analytics.example'
"""

ORDERS_EXPORT_SQL = "SELECT * FROM pos_orders"

MEMBERS_BATCH1_SQL = "SELECT * FROM loyalty_members WHERE export_batch = 1"

ORDERS_BY_DAY_SQL = """
SELECT *, CAST(try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS DATE) AS ts_date FROM pos_orders
"""

ORDERS_NEWEST_FIRST_SQL = """
SELECT *, row_number() OVER (
  ORDER BY try_strptime(ts, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, landed_at DESC NULLS LAST,
           id ASC NULLS LAST, store_id ASC NULLS LAST, state ASC NULLS LAST, sale_items ASC NULLS LAST,
           payment_method ASC NULLS LAST, order_source ASC NULLS LAST, customer_id ASC NULLS LAST,
           landing_file ASC NULLS LAST) AS row_number
FROM pos_orders
"""

ORDERS_DROP_RULES_SQL = """
SELECT id, CAST(try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts, store_id, customer_id,
       store_id || '-' || CAST(customer_id AS VARCHAR) AS unique_customer_id,
       order_source, state AS order_state, sale_items
FROM pos_orders
WHERE coalesce(length(store_id) = 5, false) AND coalesce(state IN ('CANCELED', 'COMPLETED'), false)
"""

ORDERS_FAIL_RULES_SQL = """
SELECT 'store id has 5 characters' AS rule, count(*) FILTER (WHERE NOT coalesce(length(store_id) = 5, false)) AS failed_records
FROM pos_orders
UNION ALL
SELECT 'only cancelled and completed orders', count(*) FILTER (WHERE NOT coalesce(state IN ('CANCELED', 'COMPLETED'), false))
FROM pos_orders
"""

NOT_NULL_COUNTS_SQL = """
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM pos_orders
UNION ALL SELECT 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM pos_orders
UNION ALL SELECT 'ts', count(*) FILTER (WHERE ts IS NULL) FROM pos_orders
"""

STORE_INSERTS_SQL = """
SELECT id, name, email, city, hq_address, phone_number FROM shop_locations
UNION ALL SELECT 'WRN02', 'Port Wren Jetty', NULL, 'Port Wren', NULL, NULL
UNION ALL SELECT 'LNX02', 'Lennox Riverside', NULL, 'Lennox', NULL, NULL
UNION ALL SELECT 'CLV03', 'Calloway North', NULL, 'Calloway', '5 Mill Street, Calloway', '02 5550 0003'
"""

STORE_UPDATES_SQL = """
SELECT id, name, email,
       CASE WHEN id = 'ASH001' THEN trim(city) ELSE city END AS city,
       hq_address, phone_number,
       CASE WHEN id = 'ASH001' THEN 'AUS'
            WHEN id IN ('KRI01', 'KRI02', 'MTH01', 'WKP01') THEN 'NZL'
            WHEN id IN ('BRK01', 'BRK02', 'DNM01', 'CLV01', 'CLV02', 'WRN01', 'ASH01', 'TLM01') THEN 'AUS' END AS store_country
FROM shop_locations
"""

STORE_DELETES_SQL = """
SELECT id, name, email, city, hq_address, phone_number FROM shop_locations
WHERE NOT coalesce(starts_with(lower(email), 'calloway') OR city = 'Ashgrove', false)
"""

STORE_INSERT_EVENTS_SQL = """
SELECT id, name, email, city, hq_address, phone_number,
       'insert' AS _change_type, '2023-01-01 00:00:00.000' AS _change_timestamp
FROM shop_locations
"""

# Orders through the SQL functions: correlated store-name lookup, clamped hex byte, constant.
ORDERS_SQL_FUNCTIONS_SQL = """
SELECT o.id, o.store_id,
       (SELECT min(s.name) FROM shop_locations s WHERE s.id = o.store_id) AS store_name,
       CASE WHEN o.customer_id = 0 THEN 'walk-in' WHEN o.customer_id IS NULL THEN 'unknown' ELSE 'member' END AS customer_kind,
       10 AS busy_orders_per_slot
FROM pos_orders o
"""
