"""Reference SQL for DuckDB, used to test the Spark jobs.

Each constant is a standalone DuckDB query over the input tables registered as
views under their names (``narrative_lines``, ``chat_questions``, ...). The
SQL computes the same result by a different method -- whole-file string
aggregation and ``string_split`` instead of block assembly -- so the two sides
do not share a mistake. DuckDB has no ``initcap`` and its regex dialect
differs, hence the explicit title-casing and whitespace class.
"""

from __future__ import annotations

# Title case as silver applies it: per space-separated word, first letter upper.
_TITLE = "array_to_string(list_transform(string_split(lower({c}), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"


def _title(col: str) -> str:
    return _TITLE.format(c=col)


ASSEMBLED_RECORDS_CTE = r"""
lines AS (
    SELECT DISTINCT file_path, line_seq, value FROM narrative_lines WHERE value <> ''
),
texts AS (
    SELECT file_path,
           regexp_replace(string_agg(value, ' ' ORDER BY line_seq), '[ \t\n\v\f\r]+', ' ', 'g') AS text
    FROM lines GROUP BY file_path
),
parts AS (
    SELECT file_path, string_split(text, 'final release. ') AS p FROM texts
),
numbered AS (
    SELECT file_path, unnest(p) AS part, generate_subscripts(p, 1) AS i, len(p) AS n FROM parts
),
pieces AS (
    SELECT file_path, i,
           trim(CASE WHEN i < n THEN part || 'final release.' ELSE part END, ' ') AS piece
    FROM numbered
),
assembled AS (
    SELECT CAST(row_number() OVER (ORDER BY file_path, i) - 1 AS BIGINT) AS order_key,
           file_path,
           regexp_replace(piece, '^\s*\d+\.\s*', '') AS record
    FROM pieces WHERE piece <> ''
)"""

EXTRACTED_FIELDS_CTE = ASSEMBLED_RECORDS_CTE + r""",
extracted AS (
    SELECT order_key, file_path, record,
        CAST(try_strptime(regexp_extract(record, 'On ([A-Za-z]+ \d{1,2}, \d{4})', 1), '%B %d, %Y') AS DATE) AS order_date,
        regexp_extract(record, 'customer from ([A-Za-z\s]+),', 1) AS city,
        regexp_extract(record, 'customer from [A-Za-z\s]+, ([A-Za-z\s]+) placed', 1) AS country,
        regexp_extract(record, 'order for a ([A-Za-z]+)', 1) AS vehicle_color,
        regexp_extract(record, 'order for a [A-Za-z]+ ([A-Za-z]+)', 1) AS vehicle_brand,
        regexp_extract(record, 'order for a [A-Za-z]+ [A-Za-z]+ ([A-Za-z0-9]+)', 1) AS vehicle_model,
        regexp_extract(record, 'dispatch via ([A-Za-z\s]+)\.', 1) AS transport_mode,
        CAST(try_strptime(regexp_extract(record, 'departed on ([A-Za-z]+ \d{1,2}, \d{4})', 1), '%B %d, %Y') AS DATE) AS shipment_date,
        TRY_CAST(regexp_extract(record, 'delay of (\d+) days', 1) AS INTEGER) AS delay_days,
        TRY_CAST(regexp_extract(record, 'rating of (\d+) out of', 1) AS INTEGER) AS rating,
        TRY_CAST(regexp_extract(record, 'out of (\d+)', 1) AS INTEGER) AS max_rating,
        contains(record, 'inventory verification') AS inventory_verified,
        contains(record, 'payment confirmation') AS payment_confirmed
    FROM assembled
)"""

SILVER_CTE = EXTRACTED_FIELDS_CTE + f""",
silver AS (
    SELECT record, order_date, {_title('city')} AS city, upper(country) AS country,
        {_title('vehicle_color')} AS vehicle_color, {_title('vehicle_brand')} AS vehicle_brand,
        vehicle_model, {_title('transport_mode')} AS transport_mode, shipment_date,
        delay_days, rating, max_rating, inventory_verified, payment_confirmed,
        CAST(date_diff('day', order_date, shipment_date) AS INTEGER) AS delivery_duration_days,
        delay_days > 0 AS is_late_delivery, order_key
    FROM extracted
    WHERE order_date IS NOT NULL AND shipment_date IS NOT NULL AND city <> ''
)"""


def _with(cte: str, select: str) -> str:
    return "WITH " + cte.strip() + "\n" + select.strip() + "\n"


ASSEMBLED_RECORDS = _with(ASSEMBLED_RECORDS_CTE, "SELECT order_key, file_path, record FROM assembled")

EXTRACTED_FIELDS = _with(EXTRACTED_FIELDS_CTE, "SELECT * FROM extracted")

SILVER_ORDERS_WITHOUT_LOAD_TIME = _with(SILVER_CTE, "SELECT * FROM silver")

REJECTED_RECORDS = _with(
    EXTRACTED_FIELDS_CTE,
    """
SELECT order_key, file_path, record,
       CASE WHEN order_date IS NULL THEN 'order_date'
            WHEN shipment_date IS NULL THEN 'shipment_date'
            ELSE 'city' END AS reject_reason
FROM extracted
WHERE order_date IS NULL OR shipment_date IS NULL OR city = ''
""",
)

ORDER_SUMMARY_KPIS = _with(
    SILVER_CTE,
    """
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       100.0 * count(*) FILTER (WHERE is_late_delivery) / nullif(count(is_late_delivery), 0) AS late_delivery_pct,
       avg(delay_days) AS avg_delay_days,
       avg(rating) AS avg_customer_rating
FROM silver
""",
)

BRAND_PERFORMANCE = _with(
    SILVER_CTE,
    """
SELECT vehicle_brand, CAST(count(*) AS BIGINT) AS total_orders,
       avg(rating) AS avg_rating, avg(delay_days) AS avg_delay
FROM silver GROUP BY vehicle_brand
""",
)

MONTHLY_AVG_DELAY = _with(
    SILVER_CTE,
    """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       avg(delay_days) AS avg_delay
FROM silver GROUP BY 1, 2
""",
)

HIGHEST_DELAY_DATES = _with(
    SILVER_CTE,
    """
SELECT DISTINCT order_date, delay_days FROM silver
WHERE delay_days = (SELECT max(delay_days) FROM silver)
""",
)

BRAND_MONTHLY_TREND = _with(
    SILVER_CTE,
    """
, m AS (
    SELECT vehicle_brand, CAST(year(order_date) AS INTEGER) AS year,
           CAST(month(order_date) AS INTEGER) AS month,
           CAST(count(*) AS BIGINT) AS orders, avg(delay_days) AS avg_delay
    FROM silver GROUP BY 1, 2, 3
)
SELECT a.vehicle_brand, a.year, a.month, a.orders, a.avg_delay,
       CAST(coalesce(b.orders, 0) AS BIGINT) AS prev_orders
FROM m a LEFT JOIN m b
  ON a.vehicle_brand = b.vehicle_brand
 AND b.year * 12 + b.month = a.year * 12 + a.month - 1
""",
)

CHECK_FLAG_RATES = _with(
    SILVER_CTE,
    """
SELECT inventory_verified, payment_confirmed, CAST(count(*) AS BIGINT) AS orders,
       100.0 * count(*) FILTER (WHERE is_late_delivery) / nullif(count(is_late_delivery), 0) AS late_pct
FROM silver GROUP BY 1, 2
""",
)

DURATION_DISTRIBUTION = _with(
    SILVER_CTE,
    """
SELECT delivery_duration_days, orders, late_orders,
       CAST(sum(orders) OVER (ORDER BY delivery_duration_days) AS BIGINT) AS cumulative_orders
FROM (SELECT delivery_duration_days, CAST(count(*) AS BIGINT) AS orders,
             CAST(count(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_orders
      FROM silver GROUP BY 1)
""",
)

VEHICLE_MIX_BY_COUNTRY = _with(
    SILVER_CTE,
    """
SELECT country, vehicle_brand, vehicle_model, CAST(count(*) AS BIGINT) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
FROM silver GROUP BY 1, 2, 3
""",
)

BRAND_RANK_BY_RATING = _with(
    SILVER_CTE,
    """
SELECT vehicle_brand, rated_orders, avg_rating,
       CAST(rank() OVER (ORDER BY avg_rating DESC) AS INTEGER) AS rating_rank
FROM (SELECT vehicle_brand, CAST(count(rating) AS BIGINT) AS rated_orders, avg(rating) AS avg_rating
      FROM silver WHERE rating IS NOT NULL GROUP BY 1)
""",
)

MODE_SHARE_BY_YEAR = _with(
    SILVER_CTE,
    """
SELECT CAST(year(order_date) AS INTEGER) AS year, transport_mode, CAST(count(*) AS BIGINT) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY year(order_date)) AS share
FROM silver GROUP BY year(order_date), transport_mode
""",
)

DELAY_ROLLUP_COUNTRY_CITY = _with(
    SILVER_CTE,
    """
SELECT 'city' AS level, country, city, CAST(count(*) AS BIGINT) AS orders, avg(delay_days) AS avg_delay
FROM silver GROUP BY country, city
UNION ALL
SELECT 'country', country, NULL, CAST(count(*) AS BIGINT), avg(delay_days) FROM silver GROUP BY country
UNION ALL
SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT), avg(delay_days) FROM silver
""",
)

BRAND_MODE_PIVOT = _with(
    SILVER_CTE,
    """
SELECT vehicle_brand,
       CAST(count(*) FILTER (WHERE transport_mode = 'Truck') AS BIGINT) AS truck_orders,
       CAST(count(*) FILTER (WHERE transport_mode = 'Rail') AS BIGINT) AS rail_orders,
       CAST(count(*) FILTER (WHERE transport_mode = 'Sea Freight') AS BIGINT) AS sea_freight_orders,
       CAST(count(*) FILTER (WHERE transport_mode = 'Air Cargo') AS BIGINT) AS air_cargo_orders,
       CAST(count(*) FILTER (WHERE transport_mode NOT IN ('Truck', 'Rail', 'Sea Freight', 'Air Cargo')) AS BIGINT) AS other_orders
FROM silver GROUP BY vehicle_brand
""",
)

DUPLICATE_RECORDS = _with(
    SILVER_CTE,
    """
SELECT s.record, CAST(count(*) AS BIGINT) AS copies, min(s.order_key) AS first_order_key,
       CAST(count(DISTINCT a.file_path) AS BIGINT) AS files
FROM silver s JOIN assembled a USING (order_key)
GROUP BY s.record HAVING count(*) >= 2
""",
)

FIELD_MISS_COUNTS = _with(
    EXTRACTED_FIELDS_CTE,
    """
SELECT field, misses, records FROM (
    SELECT CAST(count(*) AS BIGINT) AS records,
        CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS order_date,
        CAST(count(*) FILTER (WHERE coalesce(city, '') = '') AS BIGINT) AS city,
        CAST(count(*) FILTER (WHERE coalesce(country, '') = '') AS BIGINT) AS country,
        CAST(count(*) FILTER (WHERE coalesce(vehicle_color, '') = '') AS BIGINT) AS vehicle_color,
        CAST(count(*) FILTER (WHERE coalesce(vehicle_brand, '') = '') AS BIGINT) AS vehicle_brand,
        CAST(count(*) FILTER (WHERE coalesce(vehicle_model, '') = '') AS BIGINT) AS vehicle_model,
        CAST(count(*) FILTER (WHERE coalesce(transport_mode, '') = '') AS BIGINT) AS transport_mode,
        CAST(count(*) FILTER (WHERE shipment_date IS NULL) AS BIGINT) AS shipment_date,
        CAST(count(*) FILTER (WHERE delay_days IS NULL) AS BIGINT) AS delay_days,
        CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS rating,
        CAST(count(*) FILTER (WHERE max_rating IS NULL) AS BIGINT) AS max_rating
    FROM extracted
) UNPIVOT (misses FOR field IN (order_date, city, country, vehicle_color, vehicle_brand,
    vehicle_model, transport_mode, shipment_date, delay_days, rating, max_rating))
""",
)

DELAY_BY_TRANSPORT_MODE = _with(
    SILVER_CTE,
    """
SELECT transport_mode, CAST(count(*) AS BIGINT) AS orders, avg(delay_days) AS avg_delay,
       100.0 * count(*) FILTER (WHERE is_late_delivery) / nullif(count(is_late_delivery), 0) AS late_pct,
       avg(delivery_duration_days) AS avg_duration
FROM silver GROUP BY transport_mode
""",
)

LATE_RATE_BY_COUNTRY = _with(
    SILVER_CTE,
    """
SELECT country, CAST(count(*) AS BIGINT) AS orders, CAST(count(is_late_delivery) AS BIGINT) AS known_delay,
       CAST(count(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_orders,
       100.0 * count(*) FILTER (WHERE is_late_delivery) / nullif(count(is_late_delivery), 0) AS late_pct
FROM silver GROUP BY country
""",
)

ORDERS_BY_QUARTER = _with(
    SILVER_CTE,
    """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_orders,
       avg(rating) AS avg_rating
FROM silver GROUP BY 1, 2
""",
)

TOP_CITIES_BY_ORDERS = _with(
    SILVER_CTE,
    """
SELECT city, country, orders, order_rank FROM (
    SELECT city, country, CAST(count(*) AS BIGINT) AS orders,
           CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS order_rank
    FROM silver GROUP BY city, country
) WHERE order_rank <= 10
""",
)

RATING_DISTRIBUTION = _with(
    SILVER_CTE,
    """
SELECT max_rating, rating, CAST(count(*) AS BIGINT) AS orders,
       count(*) / sum(count(*)) OVER () AS share
FROM silver GROUP BY max_rating, rating
""",
)

ORDERS_OVER_DELAY = _with(
    SILVER_CTE,
    """
SELECT order_key, order_date, city, country, vehicle_brand, vehicle_model, transport_mode, delay_days
FROM silver WHERE delay_days > 20
""",
)

MODE_DELAY_BY_YEAR = _with(
    SILVER_CTE,
    """
SELECT CAST(year(order_date) AS INTEGER) AS year, transport_mode, CAST(count(*) AS BIGINT) AS orders,
       avg(delay_days) AS avg_delay,
       CAST(count(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_orders
FROM silver GROUP BY year(order_date), transport_mode
""",
)

TOP_COLOR_BY_CITY = _with(
    SILVER_CTE,
    """
SELECT city, country, vehicle_color, orders FROM (
    SELECT city, country, vehicle_color, CAST(count(*) AS BIGINT) AS orders,
           max(count(*)) OVER (PARTITION BY city, country) AS best
    FROM silver GROUP BY city, country, vehicle_color
) WHERE orders = best
""",
)

LATE_ORDERS_BY_YEAR = _with(
    SILVER_CTE,
    """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE NOT is_late_delivery) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE is_late_delivery IS NULL) AS BIGINT) AS unknown
FROM silver GROUP BY 1
""",
)

KPIS_FROM_STAR = ORDER_SUMMARY_KPIS

DIM_DATE = _with(
    SILVER_CTE,
    """
SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(day(date) AS INTEGER) AS day
FROM (SELECT order_date AS date FROM silver UNION SELECT shipment_date FROM silver)
""",
)

FILE_LINEAGE_SUMMARY = _with(
    EXTRACTED_FIELDS_CTE,
    """
, per_file AS (
    SELECT file_path, min(file_name) AS file_name, CAST(count(*) AS BIGINT) AS line_rows,
           CAST(count(DISTINCT line_seq) AS BIGINT) AS lines,
           min(file_mtime) AS first_mtime, max(ingested_at) AS last_ingested_at
    FROM narrative_lines GROUP BY file_path
), empties AS (
    SELECT file_path, CAST(count(DISTINCT line_seq) AS BIGINT) AS empty_lines
    FROM narrative_lines WHERE value = '' GROUP BY file_path
), recs AS (
    SELECT file_path, CAST(count(*) AS BIGINT) AS records,
           CAST(count(*) FILTER (WHERE order_date IS NOT NULL AND shipment_date IS NOT NULL AND city <> '') AS BIGINT) AS valid_orders
    FROM extracted GROUP BY file_path
)
SELECT p.file_path, p.file_name, p.line_rows, p.lines, CAST(coalesce(e.empty_lines, 0) AS BIGINT) AS empty_lines,
       CAST(coalesce(r.records, 0) AS BIGINT) AS records, CAST(coalesce(r.valid_orders, 0) AS BIGINT) AS valid_orders,
       p.first_mtime, p.last_ingested_at
FROM per_file p LEFT JOIN empties e USING (file_path) LEFT JOIN recs r USING (file_path)
""",
)

REDELIVERED_FILES = """
WITH paths AS (
    SELECT file_name, count(DISTINCT file_path) AS deliveries,
           min(file_mtime) AS first_mtime, max(file_mtime) AS last_mtime
    FROM narrative_lines GROUP BY file_name HAVING count(DISTINCT file_path) >= 2
), sets AS (
    SELECT file_name, file_path, list_sort(list(DISTINCT struct_pack(s := line_seq, v := value))) AS pairs
    FROM narrative_lines WHERE file_name IN (SELECT file_name FROM paths)
    GROUP BY file_name, file_path
)
SELECT p.file_name, CAST(p.deliveries AS BIGINT) AS deliveries, p.first_mtime, p.last_mtime,
       (SELECT count(DISTINCT pairs) FROM sets s WHERE s.file_name = p.file_name) = 1 AS same_content
FROM paths p
"""

# --- model replies -----------------------------------------------------------

_WS = r"[\s\v\x{85}\pZ]"

REPLIES_CTE = r"""
replies AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reply_id) AS copy FROM model_replies) WHERE copy = 1
),
completions AS (
    SELECT reply_id, question_id, http_status,
           CASE WHEN body IS NOT NULL AND json_valid(body)
                 AND json_type(body, '$.choices[0].message.content') = 'VARCHAR'
                THEN json_extract_string(body, '$.choices[0].message.content') ELSE '' END AS content
    FROM replies
),
sqls AS (
    SELECT reply_id, question_id,
           regexp_replace(
               regexp_extract(replace(replace(content, '```sql', ''), '```', ''), '(?s)([sS][eE][lL][eE][cC][tT].*)$', 1),
               '^WS+|WS+$', '', 'g') AS sql
    FROM completions
),
allowed AS (
    SELECT target_table FROM prompt_targets WHERE front_end = 'web'
),
screened AS (
    SELECT s.reply_id, s.question_id, s.sql,
           CASE WHEN s.sql = '' THEN 'empty'
                WHEN a.target_table IS NULL OR strpos(s.sql, a.target_table) = 0 THEN 'wrong_table'
                ELSE 'accepted' END AS status
    FROM sqls s LEFT JOIN allowed a ON true
)""".replace("WS", _WS)

EXTRACT_COMPLETION = _with(REPLIES_CTE, "SELECT * FROM completions")

EXTRACT_SQL = _with(REPLIES_CTE, "SELECT * FROM sqls")

SCREEN_SQL = _with(REPLIES_CTE, "SELECT * FROM screened")

LATEST_REPLY_PER_QUESTION = _with(
    REPLIES_CTE,
    """
SELECT question_id, reply_id, attempt, http_status,
       coalesce(http_status = 200, false) AND body IS NOT NULL AS answered
FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY attempt DESC, reply_id DESC) AS rn FROM replies)
WHERE rn = 1
""",
)

REPLY_OUTCOMES_BY_DAY = _with(
    REPLIES_CTE,
    """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 200 THEN 'ok'
            WHEN http_status = 429 THEN 'rate_limited' ELSE 'error' END AS outcome,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count(DISTINCT question_id) AS BIGINT) AS questions
FROM replies GROUP BY 1, 2
""",
)

UNANSWERED_QUESTIONS = _with(
    REPLIES_CTE,
    """
SELECT q.question_id, q.session_id, q.asked_at,
       CAST((SELECT count(*) FROM replies r WHERE r.question_id = q.question_id) AS BIGINT) AS attempts
FROM chat_questions q
WHERE q.question_id NOT IN (SELECT question_id FROM screened WHERE status = 'accepted')
""",
)

QUESTION_FREQUENCY = r"""
SELECT question_norm, CAST(count(*) AS BIGINT) AS asks, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       min(asked_at) AS first_asked
FROM (SELECT trim(regexp_replace(lower(question), 'WS+', ' ', 'g'), ' ') AS question_norm, session_id, asked_at
      FROM chat_questions)
WHERE question_norm IS NOT NULL AND question_norm <> ''
GROUP BY question_norm
""".replace("WS", _WS)

FILE_PARSE_QUALITY = _with(
    EXTRACTED_FIELDS_CTE,
    """
SELECT file_path, CAST(count(*) AS BIGINT) AS records,
    CAST(count(*) FILTER (WHERE order_date IS NOT NULL AND shipment_date IS NOT NULL AND city <> '') AS BIGINT) AS valid_orders,
    CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS order_date_misses,
    CAST(count(*) FILTER (WHERE coalesce(city, '') = '') AS BIGINT) AS city_misses,
    CAST(count(*) FILTER (WHERE coalesce(country, '') = '') AS BIGINT) AS country_misses,
    CAST(count(*) FILTER (WHERE coalesce(vehicle_color, '') = '') AS BIGINT) AS vehicle_color_misses,
    CAST(count(*) FILTER (WHERE coalesce(vehicle_brand, '') = '') AS BIGINT) AS vehicle_brand_misses,
    CAST(count(*) FILTER (WHERE coalesce(vehicle_model, '') = '') AS BIGINT) AS vehicle_model_misses,
    CAST(count(*) FILTER (WHERE coalesce(transport_mode, '') = '') AS BIGINT) AS transport_mode_misses,
    CAST(count(*) FILTER (WHERE shipment_date IS NULL) AS BIGINT) AS shipment_date_misses,
    CAST(count(*) FILTER (WHERE delay_days IS NULL) AS BIGINT) AS delay_days_misses,
    CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS rating_misses,
    CAST(count(*) FILTER (WHERE max_rating IS NULL) AS BIGINT) AS max_rating_misses
FROM extracted GROUP BY file_path
""",
)

# --- streams (their final results) -------------------------------------------

LINES_INGESTED_PER_HOUR_STREAM = """
SELECT timezone('UTC', time_bucket(INTERVAL 1 hour, timezone('UTC', ingested_at))) AS window_start,
       CAST(count(DISTINCT (file_path, line_seq)) AS BIGINT) AS lines,
       CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM narrative_lines GROUP BY 1
"""

QUESTION_VOLUME_STREAM = """
SELECT timezone('UTC', time_bucket(INTERVAL 15 minutes, timezone('UTC', asked_at))) AS window_start, channel,
       CAST(count(*) AS BIGINT) AS questions, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM chat_questions GROUP BY 1, 2
"""

REPLY_SCREENING_STREAM = SCREEN_SQL

MODE_DELAY_TREND_BY_QUARTER = _with(
    SILVER_CTE,
    """
, per_q AS (
    SELECT transport_mode, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
           CAST(count(*) AS BIGINT) AS orders, avg(delay_days) AS avg_delay
    FROM silver GROUP BY 1, 2, 3
)
SELECT a.transport_mode, a.year, a.quarter, a.orders, a.avg_delay, b.avg_delay AS prev_avg_delay
FROM per_q a LEFT JOIN per_q b
  ON a.transport_mode = b.transport_mode AND b.year * 4 + b.quarter = a.year * 4 + a.quarter - 1
""",
)

GRAMMAR_CHANGE_PREVIEW = _with(
    EXTRACTED_FIELDS_CTE,
    r"""
, widened AS (
    SELECT *,
        regexp_extract(record, 'customer from ([\pL\s]+),', 1) AS new_city,
        regexp_extract(record, 'customer from [\pL\s]+, ([\pL\s]+) placed', 1) AS new_country,
        regexp_extract(record, 'order for a (\pL+)', 1) AS new_color,
        regexp_extract(record, 'order for a \pL+ (\pL+)', 1) AS new_brand,
        regexp_extract(record, 'order for a \pL+ \pL+ ([\pL0-9]+)', 1) AS new_model,
        regexp_extract(record, 'dispatch via ([\pL\s]+)\.', 1) AS new_mode,
        order_date IS NOT NULL AND shipment_date IS NOT NULL AS dated
    FROM extracted
),
pairs AS (
    SELECT order_key, 'city' AS field, city AS old_value, new_city AS new_value, city, new_city, dated FROM widened
    UNION ALL SELECT order_key, 'country', country, new_country, city, new_city, dated FROM widened
    UNION ALL SELECT order_key, 'vehicle_color', vehicle_color, new_color, city, new_city, dated FROM widened
    UNION ALL SELECT order_key, 'vehicle_brand', vehicle_brand, new_brand, city, new_city, dated FROM widened
    UNION ALL SELECT order_key, 'vehicle_model', vehicle_model, new_model, city, new_city, dated FROM widened
    UNION ALL SELECT order_key, 'transport_mode', transport_mode, new_mode, city, new_city, dated FROM widened
)
SELECT order_key, field, old_value, new_value, dated AND city <> '' AS valid_before, dated AND new_city <> '' AS valid_after
FROM pairs WHERE old_value <> new_value
""",
)

STATEMENT_CACHE = _with(
    REPLIES_CTE,
    r"""
, asked AS (
    SELECT question_id, trim(regexp_replace(lower(question), 'WS+', ' ', 'g'), ' ') AS question_norm FROM chat_questions
),
votes AS (
    SELECT a.question_norm, s.sql, count(*) AS votes, max(r.requested_at) AS latest
    FROM screened s JOIN replies r USING (reply_id) JOIN asked a ON a.question_id = s.question_id
    WHERE s.status = 'accepted' AND a.question_norm <> '' GROUP BY ALL
)
SELECT question_norm, sql, votes,
       CAST(sum(votes) OVER (PARTITION BY question_norm) AS BIGINT) AS accepted_replies,
       (SELECT count(*) FROM asked a WHERE a.question_norm = v.question_norm) AS asks
FROM votes v
QUALIFY row_number() OVER (PARTITION BY question_norm ORDER BY votes DESC, latest DESC, sql) = 1
""".replace("WS", _WS),
)

ORDERS_AWAITING_DISPATCH = _with(
    SILVER_CTE,
    """
SELECT CAST(day AS DATE) AS date, transport_mode, count(*) AS waiting_orders
FROM (SELECT transport_mode, unnest(generate_series(CAST(order_date AS TIMESTAMP), shipment_date - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day
      FROM silver)
GROUP BY ALL
""",
)
