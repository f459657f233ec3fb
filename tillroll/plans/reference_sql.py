"""Reference SQL for the report entry points, in DuckDB's dialect.

Each constant states, as plain SQL over the extract tables registered as
views under their own names, what one report returns. They are written the
straightforward way so that tests can compare the Spark plans against an
independent formulation. The report day is 2023-11-24 (ISO week 47) and the calendar runs
from 2022-01-01 to 2023-12-31, as in :mod:`tillroll.config`.
"""

from __future__ import annotations

# Staged orders: first line per (file, uniq_id), status defaulted per file.
_STAGED = """
staged AS (
    SELECT o.uniq_id, o.date_time, o.city_id, o.city_name, o.customer_id, o.first_name,
           o.last_name, o.item_id, o.item_name, o.quantity, o.payment_amount,
           CASE WHEN f.status_missing THEN 'shipped' ELSE o.status END AS status,
           o.source_file, o.line_no
    FROM (SELECT *, row_number() OVER (PARTITION BY source_file, uniq_id ORDER BY line_no) AS rn
          FROM user_order_log) o
    JOIN (SELECT source_file, count(status) = 0 AS status_missing
          FROM user_order_log GROUP BY source_file) f ON o.source_file = f.source_file
    WHERE o.rn = 1
)"""

_FACT = """
fact AS (
    SELECT CASE WHEN CAST(date_time AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
                THEN CAST(strftime(date_time, '%Y%m%d') AS INTEGER) END AS date_id,
           item_id, customer_id, city_id, quantity,
           CAST(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END
                AS DECIMAL(14,2)) AS payment_amount,
           status, CAST(date_time AS DATE) AS sale_date, source_file
    FROM staged
)"""

_STAGED_COLUMNS = """uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name,
       item_id, item_name, quantity, payment_amount, status, source_file, line_no"""

_FACT_COLUMNS = "date_id, item_id, customer_id, city_id, quantity, payment_amount, status"

STAGED_ORDERS_SQL = f"WITH {_STAGED}\nSELECT {_STAGED_COLUMNS} FROM staged"

DAY_INCREMENT_SQL = (
    f"WITH {_STAGED}\nSELECT {_STAGED_COLUMNS} FROM staged\n"
    "WHERE source_file LIKE '%20231124\\_user\\_order\\_log.csv' ESCAPE '\\'"
)

HISTORY_SQL = f"WITH {_STAGED}\nSELECT {_STAGED_COLUMNS} FROM staged WHERE source_file LIKE 'history/%'"

SALES_FACT_SQL = f"WITH {_STAGED},{_FACT}\nSELECT {_FACT_COLUMNS} FROM fact"

SALES_FACT_DAY_SQL = (
    f"WITH {_STAGED},{_FACT}\nSELECT {_FACT_COLUMNS} FROM fact WHERE sale_date = DATE '2023-11-24'"
)

# Facts of the days 2023-11-20..26 from history plus that week's increment files.
SALES_FACT_WEEK_FILES_SQL = f"""WITH {_STAGED},{_FACT}
SELECT {_FACT_COLUMNS} FROM fact
WHERE sale_date BETWEEN DATE '2023-11-20' AND DATE '2023-11-26'
  AND (source_file LIKE 'history/%'
       OR regexp_extract(source_file, '(\\d{{8}})_user_order_log\\.csv$', 1)
          BETWEEN '20231120' AND '20231126')"""

SALES_FACT_DS_FILES_SQL = f"""WITH {_STAGED},{_FACT}
SELECT {_FACT_COLUMNS} FROM fact
WHERE sale_date = DATE '2023-11-24'
  AND (source_file LIKE 'history/%' OR source_file LIKE '%/20231124\\_user\\_order\\_log.csv' ESCAPE '\\')"""

INCREMENT_FACT_SQL = f"""WITH {_STAGED},{_FACT}
SELECT {_FACT_COLUMNS} FROM fact WHERE source_file LIKE 'increments/%'"""

INCREMENT_STAGED_SQL = (
    f"WITH {_STAGED}\nSELECT {_STAGED_COLUMNS} FROM staged WHERE source_file LIKE 'increments/%'"
)

LATE_ROWS_SQL = f"""WITH {_STAGED},
dated AS (
    SELECT source_file, line_no, uniq_id, CAST(date_time AS DATE) AS order_date,
           CAST(try_strptime(regexp_extract(source_file, '(\\d{{8}})_[^/]*$', 1), '%Y%m%d') AS DATE)
               AS batch_date
    FROM staged
    WHERE regexp_matches(source_file, '(^|/)\\d{{8}}_[^/]*$') AND date_time IS NOT NULL
)
SELECT source_file, line_no, uniq_id, order_date, batch_date,
       CAST(date_diff('day', order_date, batch_date) AS INTEGER) AS days_late
FROM dated WHERE batch_date > order_date"""

FILE_LOAD_REPORT_SQL = """
SELECT source_file,
       CAST(count(DISTINCT line_no) AS BIGINT) AS file_lines,
       CAST(count(DISTINCT uniq_id) + max(CASE WHEN uniq_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS staged_rows,
       CAST(count(DISTINCT line_no) - count(DISTINCT uniq_id)
            - max(CASE WHEN uniq_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS dropped_rows,
       count(status) = 0 AS status_defaulted
FROM user_order_log GROUP BY source_file"""

# Segments ---------------------------------------------------------------

CUSTOMER_WEEK_SEGMENTS_SQL = f"""WITH {_STAGED},{_FACT}
SELECT CAST(week(sale_date) AS INTEGER) AS week_of_year, customer_id,
       CAST(count(*) FILTER (WHERE status = 'shipped') AS BIGINT) AS shipped_rows,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded_rows,
       count(*) FILTER (WHERE status = 'shipped') = 1 AS is_new,
       count(*) FILTER (WHERE status = 'shipped') > 1 AS is_returning,
       count(*) FILTER (WHERE status = 'refunded') > 0 AS is_refunded
FROM fact WHERE date_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY week(sale_date), customer_id"""

_MART_COLUMNS = """new_customers_count, new_customers_revenue, returning_customers_count,
       returning_customers_revenue, refunded_customer_count, customers_refunded,
       period_id, period_name, item_id, city_id"""

DELETE_PERIOD_SQL = f"SELECT {_MART_COLUMNS} FROM f_customer_retention WHERE period_id <> 47"

# Dimensions --------------------------------------------------------------


def _dimension(table: str, key: str, attrs: list[str], prefer_named: bool) -> str:
    unnamed = " AND ".join(f"{a} IS NULL" for a in attrs)
    named_first = f"CASE WHEN {unnamed} THEN 1 ELSE 0 END, " if prefer_named else ""
    listed = ", ".join(attrs)
    return f"""WITH {_STAGED},
ranked AS (
    SELECT {key}, {listed},
           row_number() OVER (PARTITION BY {key}
                              ORDER BY {named_first}date_time ASC NULLS LAST, source_file, line_no) AS rn
    FROM staged WHERE {key} IS NOT NULL
)
SELECT {key}, {listed} FROM {table}
UNION ALL
SELECT {key}, {listed} FROM ranked
WHERE rn = 1 AND {key} NOT IN (SELECT {key} FROM {table})"""


DIM_ITEM_SQL = _dimension("d_item", "item_id", ["item_name"], True)
DIM_CUSTOMER_SQL = _dimension("d_customer", "customer_id", ["first_name", "last_name"], False)
DIM_CITY_SQL = _dimension("d_city", "city_id", ["city_name"], True)

def over_sales(sql: str) -> str:
    """A query over ``fact``, ``staged`` and the updated dimensions ``items`` and ``cities``, made whole."""
    return f"""WITH {_STAGED},{_FACT},
items AS ({DIM_ITEM_SQL}), cities AS ({DIM_CITY_SQL})
SELECT * FROM ({sql})"""


# Approximate reports, stated exactly ------------------------------------

DISTINCT_CUSTOMERS_BY_DAY_SQL = """
SELECT CAST(date_time AS DATE) AS day, CAST(count(DISTINCT customer_id) AS BIGINT) AS approx_customers
FROM user_order_log WHERE date_time IS NOT NULL AND customer_id IS NOT NULL
GROUP BY CAST(date_time AS DATE)"""

DISTINCT_BUYERS_PER_ITEM_SQL = """
SELECT item_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS approx_buyers
FROM user_order_log
WHERE status = 'shipped' AND item_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY item_id"""

# Files and data quality --------------------------------------------------

_LANDED = """
landed AS (
    SELECT 'customer_research' AS t, regexp_extract(source_file, '[^/]*$') AS n FROM customer_research
    UNION SELECT 'user_order_log', regexp_extract(source_file, '[^/]*$') FROM user_order_log
    UNION SELECT 'user_activity_log', regexp_extract(source_file, '[^/]*$') FROM user_activity_log
)"""

FILES_ARRIVED_SQL = f"""WITH {_LANDED},
required(table_name) AS (VALUES ('customer_research'), ('user_order_log'), ('user_activity_log'))
SELECT r.table_name,
       EXISTS (SELECT 1 FROM landed l WHERE l.t = r.table_name
               AND l.n IN ('20231124_' || r.table_name || '.csv', '2023-11-24' || r.table_name || '.csv'))
           AS arrived
FROM required r"""


def _arrived_on(table: str) -> str:
    return (
        f"EXISTS (SELECT 1 FROM landed l WHERE l.t = '{table}' AND l.n IN "
        f"(strftime(d.day, '%Y%m%d') || '_{table}.csv', strftime(d.day, '%Y-%m-%d') || '{table}.csv'))"
    )


ARRIVALS_BY_DAY_SQL = f"""WITH {_LANDED},
days AS (SELECT CAST(x AS DATE) AS day
         FROM generate_series(DATE '2022-01-01', DATE '2023-12-31', INTERVAL 1 DAY) g(x)),
flags AS (
    SELECT d.day,
           {_arrived_on('customer_research')} AS research_arrived,
           {_arrived_on('user_order_log')} AS orders_arrived,
           {_arrived_on('user_activity_log')} AS activity_arrived
    FROM days d
)
SELECT day, research_arrived, orders_arrived, activity_arrived,
       research_arrived AND orders_arrived AND activity_arrived AS all_arrived
FROM flags"""


def _day_file(table: str) -> str:
    return (
        f"regexp_extract(source_file, '[^/]*$') IN ('20231124_{table}.csv', '2023-11-24{table}.csv')"
    )


DAY_FILES_SQL = f"""
SELECT 'user_order_log' AS table_name, source_file, CAST(count(DISTINCT line_no) AS BIGINT) AS data_rows
FROM user_order_log WHERE {_day_file('user_order_log')} GROUP BY source_file
UNION ALL
SELECT 'user_activity_log', source_file, CAST(count(*) AS BIGINT)
FROM user_activity_log WHERE {_day_file('user_activity_log')} GROUP BY source_file
UNION ALL
SELECT 'customer_research', source_file, CAST(count(*) AS BIGINT)
FROM customer_research WHERE {_day_file('customer_research')} GROUP BY source_file
UNION ALL
SELECT 'price_log', source_file, CAST(count(*) AS BIGINT)
FROM price_log WHERE {_day_file('price_log')} GROUP BY source_file"""


def _not_null(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{table}_isNull' AS check_name,
       CAST(count_if(customer_id IS NULL) AS BIGINT) AS null_rows,
       count_if(customer_id IS NULL) = 0 AS passed
FROM {table}"""


ORDER_LOG_NOT_NULL_SQL = _not_null("user_order_log")
ACTIVITY_LOG_NOT_NULL_SQL = _not_null("user_activity_log")

DISTINCT_CUSTOMERS_SQL = """
SELECT 'user_order_log' AS table_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers
FROM user_order_log
UNION ALL
SELECT 'user_activity_log', CAST(count(DISTINCT customer_id) AS BIGINT) FROM user_activity_log"""


def _distinct_check(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'check_row_count_{table}' AS check_name,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS metric,
       count(DISTINCT customer_id) BETWEEN 3 * 0.99 AND 3 * 1.01 AS passed
FROM {table}"""


ORDER_LOG_DISTINCT_CHECK_SQL = _distinct_check("user_order_log")
ACTIVITY_LOG_DISTINCT_CHECK_SQL = _distinct_check("user_activity_log")


def _primary_key(table: str) -> str:
    return f"""WITH k AS (SELECT id, count(*) AS n FROM {table} GROUP BY id)
SELECT '{table}' AS table_name,
       CAST(COALESCE(sum(n) FILTER (WHERE id IS NULL), 0) AS BIGINT) AS null_ids,
       CAST(count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS BIGINT) AS repeated_ids,
       COALESCE(sum(n) FILTER (WHERE id IS NULL), 0) = 0
           AND count(*) FILTER (WHERE id IS NOT NULL AND n > 1) = 0 AS passed
FROM k"""


ACTIVITY_LOG_KEY_CHECK_SQL = _primary_key("user_activity_log")
RESEARCH_KEY_CHECK_SQL = _primary_key("customer_research")

_CHECK_RESULTS = f"""
files AS ({FILES_ARRIVED_SQL}),
results AS (
    SELECT table_name, 'file_sensor' AS check_name, arrived AS passed FROM files
    UNION ALL SELECT table_name, check_name, passed FROM ({{orders_null}})
    UNION ALL SELECT table_name, check_name, passed FROM ({{activity_null}})
    UNION ALL SELECT table_name, check_name, passed FROM ({{orders_distinct}})
    UNION ALL SELECT table_name, check_name, passed FROM ({{activity_distinct}})
)"""

_AUDIT_SELECT = """
SELECT table_name, check_name, DATE '2023-11-24' AS check_date,
       CAST(CASE WHEN passed THEN 0 ELSE 1 END AS INTEGER) AS check_result
FROM results"""

AUDIT_LOG_SQL = (
    "WITH "
    + _CHECK_RESULTS.format(
        orders_null=ORDER_LOG_NOT_NULL_SQL,
        activity_null=ACTIVITY_LOG_NOT_NULL_SQL,
        orders_distinct=ORDER_LOG_DISTINCT_CHECK_SQL,
        activity_distinct=ACTIVITY_LOG_DISTINCT_CHECK_SQL,
    ).replace("WITH landed", "landed", 1)
    + _AUDIT_SELECT
)


def _day_only(sql: str, table: str) -> str:
    return sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {_day_file(table)})")


# The three day files exist, so the gated load runs and checks the loaded day rows.
CHECKED_LOAD_SQL = (
    "WITH "
    + _CHECK_RESULTS.format(
        orders_null=_day_only(ORDER_LOG_NOT_NULL_SQL, "user_order_log"),
        activity_null=_day_only(ACTIVITY_LOG_NOT_NULL_SQL, "user_activity_log"),
        orders_distinct=_day_only(ORDER_LOG_DISTINCT_CHECK_SQL, "user_order_log"),
        activity_distinct=_day_only(ACTIVITY_LOG_DISTINCT_CHECK_SQL, "user_activity_log"),
    ).replace("WITH landed", "landed", 1)
    + _AUDIT_SELECT
)

FAIL_FAST_SQL = f"""WITH
s1 AS (SELECT 1 AS step, table_name, 'file_sensor' AS check_name, arrived AS passed
       FROM ({FILES_ARRIVED_SQL})),
s2 AS (SELECT 2 AS step, table_name, check_name, passed FROM ({ORDER_LOG_NOT_NULL_SQL})),
s3 AS (SELECT 3 AS step, table_name, check_name, passed FROM ({ACTIVITY_LOG_NOT_NULL_SQL})),
s4 AS (SELECT 4 AS step, table_name, check_name, passed FROM ({ORDER_LOG_DISTINCT_CHECK_SQL})),
s5 AS (SELECT 5 AS step, table_name, check_name, passed FROM ({ACTIVITY_LOG_DISTINCT_CHECK_SQL})),
ok1 AS (SELECT bool_and(passed) AS ok FROM s1)
SELECT * FROM s1
UNION ALL SELECT * FROM s2 WHERE (SELECT ok FROM ok1)
UNION ALL SELECT * FROM s3 WHERE (SELECT ok FROM ok1) AND (SELECT passed FROM s2)
UNION ALL SELECT * FROM s4 WHERE (SELECT ok FROM ok1) AND (SELECT passed FROM s2) AND (SELECT passed FROM s3)
UNION ALL SELECT * FROM s5 WHERE (SELECT ok FROM ok1) AND (SELECT passed FROM s2) AND (SELECT passed FROM s3)
                              AND (SELECT passed FROM s4)"""

# Full reloads ------------------------------------------------------------


def _key_ok(table: str) -> str:
    return (
        f"(SELECT count(*) FROM (SELECT id FROM {table} GROUP BY id "
        f"HAVING id IS NULL OR count(*) > 1)) = 0"
    )


RESEARCH_RELOAD_SQL = f"""SELECT id, date_id, category_id, geo_id, sales_qty, sales_amt
FROM customer_research WHERE {_key_ok('customer_research')}"""

ORDER_LOG_RELOAD_SQL = f"""SELECT id, date_time, city_id, city_name, customer_id, first_name, last_name,
       item_id, item_name, quantity, payment_amount, uniq_id, status
FROM user_order_log WHERE {_key_ok('user_order_log')}"""

ACTIVITY_LOG_RELOAD_SQL = f"""SELECT id, date_time, action_id, customer_id, quantity
FROM user_activity_log WHERE {_key_ok('user_activity_log')}"""


def _reload_outcome(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS input_rows,
       {_key_ok(table)} AS loaded,
       CAST(CASE WHEN {_key_ok(table)} THEN count(*) ELSE 0 END AS BIGINT) AS staged_rows
FROM {table}"""


FULL_RELOAD_SQL = "\nUNION ALL\n".join(
    _reload_outcome(t) for t in ("customer_research", "user_order_log", "user_activity_log")
)

PRICE_APPEND_SQL = "SELECT item_id, item_name, price, source_file FROM price_log"

MIGRATED_STAGED_SQL = f"""WITH {_STAGED}
SELECT {_STAGED_COLUMNS} FROM staged
WHERE source_file IN (SELECT source_file FROM user_order_log GROUP BY source_file HAVING count(status) = 0)"""

# Streams: the same results as the batch jobs over the files they ingest --

ACTIVITY_STREAM_SQL = "SELECT id, date_time, action_id, customer_id, quantity, source_file FROM user_activity_log"

INCREMENT_CHECKS_SQL = """
WITH lines AS (
    SELECT DISTINCT source_file, line_no, customer_id FROM user_order_log
    WHERE source_file LIKE 'increments/%'
)
SELECT source_file, CAST(count(*) AS BIGINT) AS data_rows,
       CAST(count_if(customer_id IS NULL) AS BIGINT) AS null_customer_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers,
       CAST(CASE WHEN count_if(customer_id IS NULL) = 0 THEN 0 ELSE 1 END AS INTEGER) AS check_result
FROM lines GROUP BY source_file"""
