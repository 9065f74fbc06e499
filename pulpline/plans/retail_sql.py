"""Reference SQL (DuckDB dialect) for the retail jobs, used by the tests as an independent check.

Each constant states in plain SQL what one job returns, over the raw tables registered as
views under their own names.  The CTE fragments below are shared by several statements.
"""

ORDERS_CTE = """
orders_v AS (
  SELECT id,
         CAST(try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
         store_id, customer_id,
         store_id || '-' || CAST(customer_id AS VARCHAR) AS unique_customer_id,
         order_source, state AS order_state, sale_items, landed_at
  FROM pos_orders
),
latest_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY ts DESC, landed_at DESC NULLS LAST, order_state DESC NULLS LAST,
               sale_items DESC NULLS LAST, store_id DESC NULLS LAST) AS rn
    FROM orders_v WHERE ts IS NOT NULL
  ) WHERE rn = 1
)"""

STORES_CTE = """
stores AS (
  SELECT *,
         CASE WHEN id IN ('BRK01', 'BRK02', 'DNM01', 'CLV01', 'CLV02', 'WRN01', 'ASH01', 'TLM01') THEN 'AUS'
              WHEN id IN ('KRI01', 'KRI02', 'MTH01', 'WKP01') THEN 'NZL' END AS country_code
  FROM shop_locations
)"""

ITEMS_CTE = """
item_elems AS (
  SELECT o.id AS sale_id, o.ts AS sale_ts, o.store_id, o.sale_items, o.landed_at, p.pos,
         json_extract(o.sale_items, '$[' || p.pos || ']') AS elem
  FROM orders_v o,
       LATERAL (SELECT unnest(range(CAST(json_array_length(o.sale_items) AS BIGINT))) AS pos) p
  WHERE o.ts IS NOT NULL AND json_valid(o.sale_items) AND json_type(o.sale_items) = 'ARRAY'
),
item_candidates AS (
  SELECT sale_id || '-' || CAST(pos AS VARCHAR) AS id, sale_id, sale_ts, store_id,
         CAST(pos AS INTEGER) AS item_number,
         CASE WHEN json_type(elem) = 'OBJECT' THEN elem ->> 'id' END AS product_id,
         CASE WHEN json_type(elem) = 'OBJECT' THEN elem ->> 'size' END AS product_size,
         CASE WHEN json_type(elem) = 'OBJECT' THEN elem ->> 'notes' END AS product_notes,
         CASE WHEN json_type(elem) = 'OBJECT' THEN TRY_CAST(elem ->> 'cost' AS DOUBLE) END AS product_cost,
         CASE WHEN json_type(elem) = 'OBJECT' AND json_type(elem, '$.ingredients') NOT IN ('NULL')
              THEN CAST(json_extract(elem, '$.ingredients') AS VARCHAR) END AS product_ingredients,
         sale_items, landed_at
  FROM item_elems
),
latest_items AS (
  SELECT * EXCLUDE (rn, sale_items, landed_at) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY sale_ts DESC, landed_at DESC NULLS LAST, sale_items DESC NULLS LAST) AS rn
    FROM item_candidates
  ) WHERE rn = 1
)"""

WEATHER_CTE = """
weather_bodies AS (
  SELECT DISTINCT fetch_id, requested_at,
         CAST(body ->> 'latitude' AS DOUBLE) AS latitude,
         CAST(body ->> 'longitude' AS DOUBLE) AS longitude,
         TRY_CAST(body ->> 'generationtime_ms' AS DOUBLE) AS generationtime_ms,
         body ->> 'timezone' AS timezone,
         json_extract(body, '$.hourly') AS hourly
  FROM weather_responses
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
weather_records AS (
  SELECT fetch_id, requested_at, latitude, longitude, generationtime_ms, timezone, p.pos,
         CAST(try_strptime(hourly -> '$.time' ->> p.pos, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS time,
         TRY_CAST(hourly -> '$.temperature_2m' ->> p.pos AS DOUBLE) AS temperature_2m,
         TRY_CAST(hourly -> '$.rain' ->> p.pos AS DOUBLE) AS rain
  FROM weather_bodies,
       LATERAL (SELECT unnest(range(CAST(greatest(
           coalesce(json_array_length(hourly, '$.time'), 0),
           coalesce(json_array_length(hourly, '$.temperature_2m'), 0),
           coalesce(json_array_length(hourly, '$.rain'), 0)) AS BIGINT))) AS pos) p
),
weather_latest AS (
  SELECT latitude, longitude, time,
         arg_max(timezone, struct_pack(g := generationtime_ms, r := requested_at, f := fetch_id, p := pos))
           FILTER (WHERE timezone IS NOT NULL) AS timezone,
         arg_max(generationtime_ms, struct_pack(g := generationtime_ms, r := requested_at, f := fetch_id, p := pos)) AS generationtime_ms,
         arg_max(temperature_2m, struct_pack(g := generationtime_ms, r := requested_at, f := fetch_id, p := pos))
           FILTER (WHERE temperature_2m IS NOT NULL) AS temperature_2m,
         arg_max(rain, struct_pack(g := generationtime_ms, r := requested_at, f := fetch_id, p := pos))
           FILTER (WHERE rain IS NOT NULL) AS rain
  FROM weather_records WHERE time IS NOT NULL
  GROUP BY latitude, longitude, time
)"""

COUNTRY_SALES_SQL = f"""
WITH {ORDERS_CTE}, {STORES_CTE}
SELECT s.country_code, count(DISTINCT o.id) AS number_of_sales
FROM latest_orders o JOIN stores s ON o.store_id = s.id
GROUP BY s.country_code
"""

DAILY_SALES_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE},
totals AS (SELECT sale_ts, sale_id, sum(product_cost) AS sale_total FROM latest_items GROUP BY sale_ts, sale_id)
SELECT date_trunc('day', sale_ts) AS day, avg(sale_total) AS average_daily_cost, sum(sale_total) AS total_daily_cost
FROM totals GROUP BY 1
"""

DAILY_TEMPERATURE_SQL = f"""
WITH {WEATHER_CTE}
SELECT date_trunc('day', time) AS day, avg(temperature_2m) AS average_temperature
FROM weather_latest GROUP BY 1 HAVING count(temperature_2m) > 0
"""

DAILY_SALES_WEATHER_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE}, {WEATHER_CTE},
totals AS (SELECT sale_ts, sale_id, sum(product_cost) AS sale_total FROM latest_items GROUP BY sale_ts, sale_id),
days AS (SELECT date_trunc('day', sale_ts) AS day, avg(sale_total) AS average_daily_cost,
                sum(sale_total) AS total_daily_cost FROM totals GROUP BY 1),
temps AS (SELECT date_trunc('day', time) AS day, avg(temperature_2m) AS average_temperature
          FROM weather_latest GROUP BY 1)
SELECT d.day, d.average_daily_cost, d.total_daily_cost, t.average_temperature
FROM days d LEFT JOIN temps t ON d.day = t.day
"""

POPULAR_COMBINATIONS_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE},
combos AS (
  SELECT array_to_string(list_sort(list_distinct(
           list_filter(CAST(json_extract(product_ingredients, '$') AS VARCHAR[]), lambda x: x IS NOT NULL))), '+') AS combination
  FROM latest_items
  WHERE product_id = 'custom' AND product_ingredients IS NOT NULL
    AND json_type(product_ingredients) = 'ARRAY'
),
counted AS (SELECT combination, count(*) AS items FROM combos WHERE combination <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY items DESC, combination ASC) AS INTEGER) AS rank, combination, items
FROM counted ORDER BY items DESC, combination ASC LIMIT 10
"""

ORDERS_BY_CITY_SQL = f"""
WITH {ORDERS_CTE}, {STORES_CTE}
SELECT o.store_id, o.order_source, o.order_state, s.city, s.country_code, s.name AS store_name, count(*) AS cnt
FROM latest_orders o JOIN stores s ON o.store_id = s.id
GROUP BY ALL
"""

BUSY_STORE_GROUPS_SQL = f"""
SELECT * FROM ({ORDERS_BY_CITY_SQL}) WHERE cnt > 100
"""

CANCELLATION_ALERT_SQL = f"""
SELECT store_id, order_source, store_name, cnt AS canceled_per_store, cnt > 20 AS breached
FROM ({ORDERS_BY_CITY_SQL}) WHERE order_state = 'CANCELED'
"""

RECENT_STORE_ORDERS_SQL = f"""
WITH {ORDERS_CTE}
SELECT 'BRK01' AS store_id, count(*) AS n FROM latest_orders
WHERE store_id = 'BRK01' AND ts >= TIMESTAMP '2023-06-23 00:00:00'
"""

SILVER_ORDERS_CLEAN_SQL = f"""
WITH {ORDERS_CTE}
SELECT id, ts, store_id, customer_id, unique_customer_id, order_source, order_state, sale_items FROM orders_v
"""

SILVER_ORDERS_LATEST_SQL = f"""
WITH {ORDERS_CTE}
SELECT id, ts, store_id, customer_id, unique_customer_id, order_source, order_state, sale_items FROM latest_orders
"""

SILVER_ORDER_ITEMS_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE}
SELECT * FROM latest_items
"""

SILVER_SHOPS_SQL = f"""
WITH {STORES_CTE}
SELECT * FROM stores
"""

SILVER_WEATHER_LATEST_SQL = f"""
WITH {WEATHER_CTE}
SELECT latitude, longitude, time, timezone, generationtime_ms, temperature_2m, rain FROM weather_latest
"""

WEATHER_PAYLOADS_SQL = """
SELECT fetch_id, requested_at,
       CAST(body ->> 'latitude' AS DOUBLE) AS latitude,
       CAST(body ->> 'longitude' AS DOUBLE) AS longitude,
       TRY_CAST(body ->> 'generationtime_ms' AS DOUBLE) AS generationtime_ms,
       TRY_CAST(body ->> 'utc_offset_seconds' AS BIGINT) AS utc_offset_seconds,
       body ->> 'timezone' AS timezone,
       CAST(json_extract(body, '$.hourly') AS VARCHAR) AS hourly
FROM weather_responses
WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

MEMBERS_CTE = """
members AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY export_batch, creation_date NULLS FIRST, customer_firstname NULLS FIRST,
               customer_lastname NULLS FIRST, country NULLS FIRST, customer_email NULLS FIRST,
               address NULLS FIRST, gender NULLS FIRST, age_group NULLS FIRST, exported_at NULLS FIRST) AS rn
    FROM loyalty_members
  ) WHERE rn = 1
)"""

ORDERS_WITH_MEMBERS_SQL = f"""
WITH {ORDERS_CTE}, {MEMBERS_CTE}
SELECT o.id, o.customer_id, o.store_id, o.ts, m.customer_firstname, m.customer_lastname, m.country
FROM latest_orders o JOIN members m ON o.customer_id = m.id
"""

STORE_COUNTRY_DEFAULT_SQL = """
SELECT DISTINCT store_id,
       CASE WHEN store_id IN ('KRI01', 'KRI02', 'MTH01', 'WKP01') THEN 'NZ' ELSE 'AU' END AS country
FROM pos_orders
"""

STORE_COUNTRY_COUNTS_SQL = f"""
WITH {STORES_CTE}
SELECT country_code, count(id) AS stores FROM stores GROUP BY country_code
UNION ALL
SELECT 'ALL', count(*) FROM shop_locations
"""

BUSY_PERIOD_FLAGS_SQL = f"""
WITH {ORDERS_CTE},
o AS (
  SELECT id, ts, store_id,
         CASE WHEN store_id IN ('KRI01', 'KRI02', 'MTH01', 'WKP01') THEN 'NZ' ELSE 'AU' END AS country
  FROM latest_orders
)
SELECT o.id, o.ts, o.store_id, o.country,
       hour(o.ts) IN (11, 12, 16, 17)
       OR ((dayofweek(o.ts) IN (0, 6) OR month(o.ts) IN (12, 1, 2)
            OR EXISTS (SELECT 1 FROM trading_holidays h
                       WHERE h.country = o.country AND h.holiday_date = CAST(o.ts AS DATE)))
           AND (hour(o.ts) BETWEEN 10 AND 14 OR hour(o.ts) BETWEEN 16 AND 19)) AS busy
FROM o
"""

TRADING_TIME_SPINE_SQL = """
SELECT s.id AS store_id, CAST(d.day AS TIMESTAMP) + INTERVAL 7 HOUR + t.k * INTERVAL 10 MINUTE AS slot_start
FROM shop_locations s,
     (SELECT unnest(generate_series(DATE '2023-03-01', DATE '2023-06-30', INTERVAL 1 DAY)) AS day) d,
     (SELECT unnest(range(84)) AS k) t
"""

EVENT_QUALITY_REPORT_SQL = """
WITH ev AS (
  SELECT DISTINCT id, "timestamp", details FROM pipeline_events WHERE event_type = 'flow_progress'
),
e AS (
  SELECT id, "timestamp",
         unnest(CAST(json_extract(details, '$.flow_progress.data_quality.expectations') AS JSON[])) AS x
  FROM ev
  WHERE json_type(details, '$.flow_progress.data_quality.expectations') = 'ARRAY'
)
SELECT id, "timestamp", x ->> 'dataset' AS dataset, x ->> 'name' AS name,
       TRY_CAST(x ->> 'passed_records' AS BIGINT) AS passed_records,
       TRY_CAST(x ->> 'failed_records' AS BIGINT) AS failed_records
FROM e ORDER BY "timestamp" DESC
"""

EVENT_JSON_PATHS_SQL = """
SELECT DISTINCT id,
       json_extract_string(details, '$.origin."flow name"') AS flow_name,
       json_extract_string(details, '$.origin."update:id"') AS update_id,
       json_extract_string(details, '$.flow_definition.output_dataset') AS output_dataset,
       json_extract_string(details, '$.flow_definition.input_datasets[0]') AS first_input,
       CAST(json_extract(details, '$.flow_progress.metrics') AS VARCHAR) AS metrics
FROM pipeline_events
"""

BEST_TUNING_RUN_SQL = """
WITH done AS (SELECT * FROM tuning_runs WHERE status = 'FINISHED'),
best AS (
  SELECT experiment, 'best' AS pick, run_id, model_family, val_roc_auc FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY val_roc_auc DESC NULLS LAST, run_id) AS rn FROM done
  ) WHERE rn = 1
),
worst AS (
  SELECT experiment, 'worst' AS pick, run_id, model_family, val_roc_auc FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY val_roc_auc ASC NULLS LAST, run_id) AS rn FROM done
  ) WHERE rn = 1
)
SELECT * FROM best UNION ALL SELECT * FROM worst
"""

ITEM_QUALITY_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE}
SELECT 'custom juice has ingredients' AS name,
       count(*) - count(*) FILTER (product_id = 'Custom' AND product_ingredients IS NULL) AS passed_records,
       count(*) FILTER (product_id = 'Custom' AND product_ingredients IS NULL) AS failed_records
FROM item_candidates
"""

MEMBER_RETENTION_SQL = f"""
WITH {ORDERS_CTE},
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', ts) AS DATE) AS m FROM latest_orders WHERE customer_id <> 0),
cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_later,
       count(*) AS active_customers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
"""

BOUGHT_TOGETHER_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE},
lines AS (SELECT DISTINCT sale_id, product_id AS p FROM latest_items WHERE product_id IS NOT NULL),
totals AS (SELECT count(DISTINCT sale_id) AS total FROM lines),
singles AS (SELECT p, count(*) AS n FROM lines GROUP BY 1),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS baskets
  FROM lines a JOIN lines b ON a.sale_id = b.sale_id AND a.p < b.p GROUP BY 1, 2
)
SELECT product_a, product_b, baskets, baskets / total AS support,
       baskets / a.n AS confidence_a_b, baskets / b.n AS confidence_b_a,
       (baskets / total) / ((a.n / total) * (b.n / total)) AS lift
FROM pairs JOIN singles a ON a.p = product_a JOIN singles b ON b.p = product_b, totals
WHERE baskets / total >= 0.001
"""

COUNTRY_SALES_BY_DAY_SQL = f"""
WITH {ORDERS_CTE}, {STORES_CTE}
SELECT date_trunc('day', o.ts) AS day, s.country_code, count(DISTINCT o.id) AS number_of_sales
FROM latest_orders o JOIN stores s ON o.store_id = s.id
GROUP BY ALL
"""

PRODUCT_HISTORY_CTE = """
changes AS (
  SELECT DISTINCT id, name, ingredients, _change_type AS kind,
         CAST(try_strptime(_change_timestamp, '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS changed_at
  FROM product_changes
),
events AS (
  SELECT * FROM changes WHERE changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY
    CASE kind WHEN 'delete' THEN 3 WHEN 'update' THEN 2 ELSE 1 END DESC, name DESC NULLS LAST, ingredients DESC NULLS LAST) = 1
),
lives AS (
  SELECT *, count(*) FILTER (WHERE kind = 'delete') OVER (PARTITION BY id ORDER BY changed_at) AS life FROM events
),
recipes AS (
  SELECT id, changed_at AS start_date, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS end_date, kind,
         last_value(CASE WHEN kind <> 'delete' THEN ingredients END IGNORE NULLS) OVER (PARTITION BY id, life ORDER BY changed_at) AS ingredients
  FROM lives
)"""

INGREDIENT_DEMAND_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE}, {PRODUCT_HISTORY_CTE},
made AS (
  SELECT i.id, i.store_id, date_trunc('day', i.sale_ts) AS day, coalesce(i.product_ingredients, r.ingredients) AS text
  FROM latest_items i LEFT JOIN recipes r
    ON i.product_id = r.id AND r.kind <> 'delete' AND r.start_date <= i.sale_ts AND (r.end_date IS NULL OR i.sale_ts < r.end_date)
),
named AS (
  SELECT id, store_id, day,
         list_distinct(list_filter(list_transform(
           CASE WHEN json_valid(text) AND json_type(text) = 'ARRAY' THEN CAST(json_extract(text, '$') AS VARCHAR[]) ELSE string_split(text, ',') END,
           lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13))), lambda x: x <> '')) AS names
  FROM made
)
SELECT store_id, day, ingredient, count(*) AS items
FROM (SELECT store_id, day, unnest(CASE WHEN coalesce(len(names), 0) = 0 THEN [NULL] ELSE names END) AS ingredient FROM named)
GROUP BY ALL
"""

STORE_BOARD_SQL = f"""
WITH {ORDERS_CTE}
SELECT o.store_id, date_trunc('day', o.ts) AS day, count(*) AS orders,
       count(*) FILTER (WHERE order_state = 'PENDING') AS pending_orders,
       count(*) FILTER (WHERE order_state = 'CANCELED') AS canceled_orders,
       sum(list_sum(list_transform(
         CASE WHEN json_valid(sale_items) AND json_type(sale_items) = 'ARRAY' THEN CAST(json_extract(sale_items, '$') AS JSON[]) END,
         lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN TRY_CAST(e ->> 'cost' AS DOUBLE) END))) AS revenue
FROM latest_orders o GROUP BY ALL
"""

FLOW_RUNS_SQL = """
WITH events AS (
  SELECT DISTINCT ON (id) id, timestamp, details -> '$.origin' ->> 'update:id' AS update_id, details -> '$.origin' ->> 'flow name' AS flow_name,
         details ->> '$.flow_progress.status' AS status, CAST(details ->> '$.flow_progress.metrics.num_output_rows' AS BIGINT) AS rows
  FROM pipeline_events WHERE event_type = 'flow_progress'
),
runs AS (
  SELECT update_id, flow_name, arg_max(status, struct_pack(t := timestamp, i := id)) AS status,
         min(timestamp) FILTER (WHERE status = 'RUNNING') AS started_at,
         max(timestamp) FILTER (WHERE status IN ('COMPLETED', 'FAILED')) AS ended_at, CAST(sum(rows) AS BIGINT) AS output_rows
  FROM events WHERE update_id IS NOT NULL AND flow_name IS NOT NULL GROUP BY 1, 2
)
SELECT update_id, flow_name, status, started_at, ended_at, epoch_us(ended_at) / 1e6 - epoch_us(started_at) / 1e6 AS seconds, output_rows FROM runs
"""

MEMBER_DATA_LINEAGE_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT lower(source_table) AS st, lower(source_column) AS sc, lower(target_table) AS tt, lower(target_column) AS tc FROM column_lineage
),
readable AS (
  SELECT DISTINCT lower(table_name) AS name FROM table_grants
  WHERE analyst_email = 'blake.noor@analytics.example' AND privilege = 'SELECT'
),
made AS (
  SELECT c AS member_column, name AS t, c, 0 AS depth
  FROM readable, (VALUES ('customer_firstname'), ('customer_lastname'), ('customer_email'), ('address')) v(c) WHERE name = 'bronze_members'
  UNION
  SELECT member_column, tt, tc, depth + 1 FROM made JOIN edges ON t = st AND c = sc WHERE depth < 50
),
tables AS (
  SELECT member_column, t, list_sort(list(DISTINCT c)) AS names, min(depth) AS depth
  FROM made WHERE NOT (t = 'bronze_members' AND c = member_column) GROUP BY 1, 2
)
SELECT member_column, name AS table_name, CASE WHEN name IS NOT NULL THEN names END AS column_names, depth
FROM tables LEFT JOIN readable ON t = name
"""

QUARANTINE_SQL = f"""
WITH {ORDERS_CTE},
judged AS (
  SELECT *, list_filter([CASE WHEN coalesce(order_state NOT IN ('CANCELED', 'COMPLETED'), true) THEN 'only cancelled and completed orders' END,
                         CASE WHEN length(store_id) <> 5 THEN 'store id has 5 characters' END], lambda r: r IS NOT NULL) AS failed_rules
  FROM latest_orders
)
SELECT id, ts, store_id, customer_id, unique_customer_id, order_source, order_state, sale_items, failed_rules
FROM judged WHERE len(failed_rules) > 0
"""
