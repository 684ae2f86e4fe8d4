"""DuckDB SQL stating what the price reports return, over the delivered tables as views.

The ingest statements use the standard run date 2027-01-10 and the mark of
'price_records'.
"""

from ..functions.text import ANY_WHITESPACE
from . import bonds_sql as _bonds_sql

# The white-space characters trimmed from names, as a DuckDB expression.
_WS = "(" + " || ".join(f"chr({ord(c)})" for c in ANY_WHITESPACE) + ")"

FIRST = r"""
first_rows AS (
  SELECT date, premise_code, item_code, price, src_file, src_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY date, premise_code, item_code ORDER BY src_file, src_pos) AS rn
    FROM price_landing) WHERE rn = 1
)"""

DEDUP_FIRST_PRICES = "WITH " + FIRST + "\nSELECT * FROM first_rows"

PREMISES = r"""
premises AS (
  SELECT DISTINCT CAST(premise_code AS BIGINT) AS premise_code, premise, address, premise_type, state, district
  FROM price_premises WHERE premise_code IS NOT NULL AND NOT isnan(premise_code)
)"""

ENRICH_PRICES = "WITH " + PREMISES + r""",
items AS (SELECT DISTINCT * FROM price_items)
SELECT l.src_file, l.src_pos, l.date, l.premise_code, l.item_code, l.price,
       i.item, i.unit, i.item_group, i.item_category,
       p.premise, p.address, p.premise_type, p.state, p.district
FROM price_landing l LEFT JOIN items i ON l.item_code = i.item_code
LEFT JOIN premises p ON l.premise_code = p.premise_code"""

ITEM_PRICE_BY_STATE_MONTH = "WITH " + FIRST + "," + PREMISES + r""",
states AS (
  SELECT DISTINCT premise_code, upper(trim(state, """ + _WS + r""")) AS state FROM premises
  WHERE state IS NOT NULL
)
SELECT date_trunc('month', f.date)::DATE AS month, f.item_code, s.state, count(*) AS n_obs,
       count(DISTINCT f.premise_code) AS n_premises, avg(f.price) AS mean_price
FROM first_rows f LEFT JOIN states s ON f.premise_code = s.premise_code
WHERE f.price IS NOT NULL
GROUP BY 1, 2, 3"""

PRICE_DESCRIBE_BY_GROUP = "WITH " + FIRST + r""",
groups AS (SELECT DISTINCT item_code, lower(trim(item_group, """ + _WS + r""")) AS item_group FROM price_items)
SELECT g.item_group, count(f.price) AS n, avg(f.price) AS mean, stddev_samp(f.price) AS std,
       min(f.price) AS min_price, quantile_cont(f.price, 0.25) AS q25, quantile_cont(f.price, 0.5) AS q50,
       quantile_cont(f.price, 0.75) AS q75, max(f.price) AS max_price
FROM first_rows f LEFT JOIN groups g ON f.item_code = g.item_code
WHERE f.price IS NOT NULL AND NOT isnan(f.price)
GROUP BY g.item_group"""

PRICE_HISTOGRAM = "WITH " + FIRST + r""",
vals AS (SELECT price AS v FROM first_rows WHERE price IS NOT NULL AND NOT isnan(price)),
r0 AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
r AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0),
w AS (SELECT lo, (hi - lo) / 10 AS w FROM r),
counts AS (SELECT least(floor((v - lo) / w), 9)::INT AS bin, count(*) AS n FROM vals, w GROUP BY 1)
SELECT b.i::INT AS bin, w.lo + b.i * w.w AS lo, w.lo + b.i * w.w + w.w AS hi, coalesce(c.n, 0) AS n
FROM range(10) b(i) CROSS JOIN w LEFT JOIN counts c ON c.bin = b.i"""

MARK = r"""
mark AS (
  SELECT max(CASE WHEN regexp_full_match(latest_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN TRY_CAST(latest_date AS DATE) END) AS m
  FROM ingest_marks WHERE tablename = 'price_records'
),
months AS (
  SELECT g::DATE AS month, 'prices_' || strftime(g, '%Y-%m') || '.parquet' AS file_name
  FROM mark, generate_series(date_trunc('month', m), date_trunc('month', DATE '2027-01-10'), INTERVAL 1 MONTH) t(g)
  WHERE m IS NOT NULL AND m <= DATE '2027-01-10'
),
files AS (SELECT DISTINCT src_file FROM price_landing),
pending AS (
  SELECT m.month, m.file_name, f.src_file IS NOT NULL AS available
  FROM months m LEFT JOIN files f ON f.src_file = m.file_name
)"""

INGEST = MARK + r""",
cand AS (
  SELECT l.* FROM price_landing l, mark
  WHERE l.src_file IN (SELECT file_name FROM pending WHERE available) AND l.date > mark.m AND mark.m < DATE '2027-01-10'
),
loaded AS (
  SELECT date, premise_code, item_code, price, src_file FROM (
    SELECT *, row_number() OVER (PARTITION BY date, premise_code, item_code ORDER BY src_file, src_pos) AS rn FROM cand
  ) WHERE rn = 1
)"""

WATERMARK_STATUS = "WITH " + MARK + r"""
SELECT 'price_records' AS tablename, m AS mark, DATE '2027-01-10' AS today, coalesce(m >= DATE '2027-01-10', false) AS up_to_date
FROM mark"""

PENDING_MONTHS = "WITH " + MARK + "\nSELECT * FROM pending"

READ_AVAILABLE_MONTHS = "WITH " + MARK + r"""
SELECT * FROM price_landing WHERE src_file IN (SELECT file_name FROM pending WHERE available)"""

PRICES_AFTER_MARK = "WITH " + MARK + r"""
SELECT l.* FROM price_landing l, mark
WHERE l.src_file IN (SELECT file_name FROM pending WHERE available) AND l.date > mark.m"""

INGEST_PRICES = "WITH " + INGEST + r"""
SELECT CAST(date AS TIMESTAMP) AS date, premise_code, item_code, price FROM loaded"""

RESTART_PRICE_INGEST = INGEST_PRICES

LOAD_AUDIT = "WITH " + INGEST + r"""
SELECT count(*) AS rows_loaded, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates
FROM loaded"""

ADVANCE_WATERMARK = "WITH " + INGEST + r""",
gap AS (SELECT min(month) AS g FROM pending WHERE NOT available),
best AS (
  SELECT max(l.date) AS d FROM loaded l, gap
  WHERE gap.g IS NULL OR strptime(substr(l.src_file, 8, 7) || '-01', '%Y-%m-%d')::DATE < gap.g
)
SELECT 'price_records' AS tablename, strftime(greatest(coalesce(best.d, mark.m), mark.m), '%Y-%m-%d') AS latest_date
FROM mark, best"""

READ_ANNUAL_PRICE_FILES = r"""
SELECT * FROM price_landing WHERE starts_with(src_file, 'prices_annual_')"""

BULK_LOAD_PRICES = r"""
SELECT CAST(date AS TIMESTAMP) AS date, premise_code, item_code, price
FROM price_landing WHERE starts_with(src_file, 'prices_annual_')"""

WRITE_MONTH_PARTITIONED = r"""
SELECT date_trunc('month', date)::DATE AS month, count(*) AS n_rows, min(date) AS min_date, max(date) AS max_date
FROM price_landing WHERE starts_with(src_file, 'prices_annual_') GROUP BY 1"""

WRITE_RANGE_PARTITIONED = r"""
SELECT premise_code - ((premise_code % 1000) + 1000) % 1000 AS range_start, count(*) AS n_rows
FROM price_landing GROUP BY 1"""

BULK_LOAD_ITEMS = "SELECT item_code, item, unit, item_group, item_category FROM price_items"

BULK_LOAD_PREMISES = r"""
SELECT CAST(premise_code AS BIGINT) AS premise_code, premise, address, premise_type, state, district
FROM price_premises WHERE premise_code IS NOT NULL AND NOT isnan(premise_code)"""

WRITE_DECLARED_TABLE = r"""
SELECT item_code, item, unit, item_group, item_category FROM price_items
UNION ALL
SELECT item_code, item, unit, item_group, item_category FROM price_items"""

STREAM_PRICES = "WITH " + MARK + r""",
monthly AS (
  SELECT * FROM price_landing WHERE regexp_full_match(src_file, 'prices_[0-9]{4}-[0-9]{2}\.parquet')
),
file_max AS (SELECT src_file, max(date) AS latest FROM monthly GROUP BY src_file),
cuts AS (
  SELECT src_file, max(latest) OVER (ORDER BY src_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 31 AS cut
  FROM file_max
),
kept AS (
  SELECT l.* FROM monthly l JOIN cuts c USING (src_file), mark
  WHERE (mark.m IS NULL OR l.date > mark.m) AND (c.cut IS NULL OR l.date >= c.cut)
)
SELECT CAST(date AS TIMESTAMP) AS date, premise_code, item_code, price FROM (
  SELECT *, row_number() OVER (PARTITION BY date, premise_code, item_code ORDER BY src_file, src_pos) AS rn FROM kept
) WHERE rn = 1"""

PRICE_QUALITY_REPORT = "WITH " + FIRST + r""",
med AS (SELECT item_code, quantile_cont(price, 0.5) AS median_price FROM first_rows WHERE price > 0 GROUP BY 1)
SELECT f.item_code, count(*) AS n_obs, count(*) FILTER (WHERE f.price IS NULL) AS n_missing,
       count(*) FILTER (WHERE f.price = 0) AS n_zero, any_value(m.median_price) AS median_price,
       count(*) FILTER (WHERE f.price > m.median_price * 50.0) AS n_extreme
FROM first_rows f LEFT JOIN med m USING (item_code) GROUP BY f.item_code"""

# Rows loaded per declared table by the one-time backfill.
BULK_LOAD_REPORT = "WITH " + _bonds_sql.CAST + r""",
funds AS (SELECT unnest(data) AS r FROM fund_envelopes)
SELECT 'fund_returns' AS "table", count(*) AS rows_loaded, min(make_date(r.year, 1, 1)) AS first_date,
       max(make_date(r.year, 1, 1)) AS last_date FROM funds
UNION ALL
SELECT 'bonds_gii', count(*), min(trading_date), max(trading_date) FROM typed WHERE instrument = 'gii'
UNION ALL
SELECT 'bonds_mgs', count(*), min(trading_date), max(trading_date) FROM typed WHERE instrument = 'mgs'
UNION ALL
SELECT 'price_items', count(*), NULL::DATE, NULL::DATE FROM price_items
UNION ALL
SELECT 'price_premises', count(*), NULL::DATE, NULL::DATE FROM price_premises
WHERE premise_code IS NOT NULL AND NOT isnan(premise_code)
UNION ALL
SELECT 'price_records', count(*), min(date), max(date) FROM price_landing WHERE starts_with(src_file, 'prices_annual_')"""

_POSITIVE = FIRST + r""",
positive AS (SELECT * FROM first_rows WHERE price > 0 AND NOT isnan(price))"""

_STATES = PREMISES + """,
states AS (SELECT DISTINCT premise_code, upper(trim(state, """ + _WS + """)) AS state FROM premises WHERE state IS NOT NULL)"""

# A chained monthly index over `obs (s, g, month, item_code, price)`, one series for each (s, g).
CHAINED_INDEX = r"""
cells AS (SELECT s, g, month, item_code, avg(price) AS p FROM obs GROUP BY ALL),
steps AS (SELECT s, g, month, lag(month) OVER (PARTITION BY s, g ORDER BY month) AS previous FROM (SELECT DISTINCT s, g, month FROM cells)),
changes AS (
  SELECT t.s, t.g, t.month, count(b.p) AS n_items, exp(avg(ln(c.p / b.p))) AS relative
  FROM steps t JOIN cells c ON c.s IS NOT DISTINCT FROM t.s AND c.g IS NOT DISTINCT FROM t.g AND c.month = t.month
  LEFT JOIN cells b ON b.s IS NOT DISTINCT FROM t.s AND b.g IS NOT DISTINCT FROM t.g AND b.month = t.previous AND b.item_code = c.item_code
  GROUP BY ALL
),
chained AS (
  SELECT *, 100 * product(coalesce(relative, 1)) OVER (PARTITION BY s, g ORDER BY month ROWS UNBOUNDED PRECEDING) AS price_index
  FROM changes
)"""

PRICE_INDEX_BY_STATE = "WITH " + _POSITIVE + "," + _STATES + r""",
groups AS (SELECT DISTINCT item_code, lower(trim(item_group, """ + _WS + r""")) AS item_group FROM price_items),
obs AS (
  SELECT s.state AS s, g.item_group AS g, date_trunc('month', f.date)::DATE AS month, f.item_code, f.price
  FROM positive f LEFT JOIN states s USING (premise_code) LEFT JOIN groups g ON g.item_code = f.item_code
),""" + CHAINED_INDEX + r"""
SELECT s AS state, g AS item_group, month, n_items, relative, price_index FROM chained"""

# The premise's name is left out: any of its names will do.
CHEAPEST_PREMISES = "WITH " + _POSITIVE + "," + _STATES + r""",
latest AS (
  SELECT item_code, premise_code, max_by(price, date) AS price, max(date) AS price_date FROM positive
  WHERE date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' GROUP BY ALL
),
ranked AS (
  SELECT l.*, s.state, row_number() OVER (PARTITION BY item_code, state ORDER BY price, premise_code)::INT AS position
  FROM latest l JOIN states s USING (premise_code)
)
SELECT item_code, state, position, premise_code, price, price_date FROM ranked WHERE position <= 3"""

# price_records after the backfill of the annual files and the first ingest.
_RECORDS = INGEST + r""",
annual AS (SELECT * FROM price_landing WHERE starts_with(src_file, 'prices_annual_')),
stored AS (
  SELECT src_file, date, premise_code, item_code, price FROM annual
  UNION ALL
  SELECT src_file, date, premise_code, item_code, price FROM loaded l
  WHERE NOT EXISTS (SELECT 1 FROM annual a WHERE (a.date, a.premise_code, a.item_code) = (l.date, l.premise_code, l.item_code))
)"""

RECONCILE_PRICE_FILES = "WITH " + _RECORDS + r""",
counts AS (
  SELECT src_file, count(*) AS rows_landed,
         count(*) FILTER (WHERE NOT starts_with(src_file, 'prices_annual_') AND NOT due) AS rows_not_due,
         count(*) FILTER (WHERE due AND date <= m) AS rows_too_old
  FROM (SELECT l.*, m, m < DATE '2027-01-10' AND l.src_file IN (SELECT file_name FROM pending) AS due
        FROM (SELECT * FROM price_landing) l, mark) GROUP BY 1
),
kept AS (SELECT src_file, count(*) AS n, min(date) AS first_date, max(date) AS last_date FROM stored GROUP BY 1)
SELECT c.src_file, rows_landed, coalesce(n, 0) AS rows_loaded, rows_not_due, rows_too_old,
       rows_landed - coalesce(n, 0) - rows_not_due - rows_too_old AS rows_repeated, first_date, last_date
FROM counts c LEFT JOIN kept k USING (src_file)"""

BOOTSTRAP_STORE = "WITH " + _RECORDS + "," + _bonds_sql.CAST + r""",
rows AS (
  SELECT 'price_records' AS table_name, date_trunc('month', date)::DATE AS partition_start FROM stored
  UNION ALL SELECT 'bonds_' || instrument, date_trunc('year', trading_date)::DATE FROM typed
  UNION ALL SELECT 'price_items', NULL FROM price_items
  UNION ALL SELECT 'price_premises', NULL FROM price_premises WHERE premise_code IS NOT NULL AND NOT isnan(premise_code)
  UNION ALL SELECT 'fund_returns', NULL FROM (SELECT unnest(data) FROM fund_envelopes)
),
names AS (SELECT unnest(['price_records', 'bonds_gii', 'bonds_mgs', 'price_items', 'price_premises', 'fund_returns']) AS table_name)
SELECT n.table_name, r.partition_start, count(r.table_name) AS n_rows
FROM names n LEFT JOIN rows r ON r.table_name = n.table_name GROUP BY 1, 2"""
