"""DuckDB SQL stating what the bond reports return, over the delivered tables as views.

These are independent statements of the reports (JSON handled by DuckDB's
own functions), used by the tests to check the Spark jobs.
"""

# Fetch log with the parse outcome: status 200, valid JSON, `data` an object.
DECODED = r"""
valid AS (
  SELECT fetch_id, request_date, fetched_at, status,
         CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM bond_responses
),
decoded AS (
  SELECT fetch_id, request_date, fetched_at, status, parsed, CASE WHEN parsed THEN doc END AS body
  FROM (SELECT *, coalesce(status = 200 AND json_type(json_extract(doc, '$.data')) = 'OBJECT', false) AS parsed
        FROM valid)
)"""

SUMMARY = DECODED + r""",
summary AS (
  SELECT fetch_id, request_date, status, parsed,
         CASE WHEN parsed THEN json_extract_string(body, '$.meta.last_updated') END AS last_updated,
         CASE WHEN parsed AND json_type(json_extract(body, '$.data.government_investment_issues')) = 'ARRAY'
              THEN json_array_length(json_extract(body, '$.data.government_investment_issues'))::INT END AS n_gii,
         CASE WHEN parsed AND json_type(json_extract(body, '$.data.malaysian_government_securities')) = 'ARRAY'
              THEN json_array_length(json_extract(body, '$.data.malaysian_government_securities'))::INT END AS n_mgs,
         CASE WHEN parsed AND json_type(json_extract(body, '$.data.short_terms_bills')) = 'ARRAY'
              THEN json_array_length(json_extract(body, '$.data.short_terms_bills'))::INT END AS n_bills
  FROM decoded
)"""

# Records of parsed fetches, one row per list element; keys and values stripped,
# the later of two keys that strip alike wins.
RECORDS = SUMMARY + r""",
lists AS (
  SELECT d.fetch_id, d.fetched_at, s.n_mgs, i.instrument,
         json_extract(d.body, '$.data.' || i.name)::JSON[] AS arr
  FROM decoded d JOIN summary s USING (fetch_id),
       (VALUES ('gii', 'government_investment_issues'), ('mgs', 'malaysian_government_securities'),
               ('bills', 'short_terms_bills')) i(instrument, name)
  WHERE d.parsed AND json_type(json_extract(d.body, '$.data.' || i.name)) = 'ARRAY'
),
elems AS (
  SELECT fetch_id, fetched_at, n_mgs, instrument,
         unnest(arr) AS rec, unnest(range(len(arr)))::INT AS record_index
  FROM lists
),
pairs AS (
  SELECT e.fetch_id, e.instrument, e.record_index, trim(j.key, e' \t\r\n') AS k,
         json_extract_string(j.value, '$') AS v, j.id
  FROM elems e LEFT JOIN LATERAL json_each(e.rec) j ON true
),
records AS (
  SELECT p.fetch_id, p.instrument, p.record_index, any_value(e.fetched_at) AS fetched_at,
         any_value(e.n_mgs) AS n_mgs,
         trim(max_by(v, id) FILTER (WHERE k = 'trading_date'), e' \t\r\n') AS trading_date,
         trim(max_by(v, id) FILTER (WHERE k = 'tenure'), e' \t\r\n') AS tenure,
         trim(max_by(v, id) FILTER (WHERE k = 'maturity_month'), e' \t\r\n') AS maturity_month,
         trim(max_by(v, id) FILTER (WHERE k = 'maturity_year'), e' \t\r\n') AS maturity_year,
         trim(max_by(v, id) FILTER (WHERE k = 'coupon'), e' \t\r\n') AS coupon,
         trim(max_by(v, id) FILTER (WHERE k = 'tra_yie_low'), e' \t\r\n') AS tra_yie_low,
         trim(max_by(v, id) FILTER (WHERE k = 'tra_yie_high'), e' \t\r\n') AS tra_yie_high,
         trim(max_by(v, id) FILTER (WHERE k = 'tra_yie_close'), e' \t\r\n') AS tra_yie_close,
         trim(max_by(v, id) FILTER (WHERE k = 'tot_vol'), e' \t\r\n') AS tot_vol,
         trim(max_by(v, id) FILTER (WHERE k = 'daily_change'), e' \t\r\n') AS daily_change
  FROM pairs p JOIN elems e USING (fetch_id, instrument, record_index)
  GROUP BY p.fetch_id, p.instrument, p.record_index
)"""

DISTINCT_RECORDS = RECORDS + r""",
distinct_records AS (
  SELECT DISTINCT instrument, trading_date, tenure, maturity_month, maturity_year, coupon,
         tra_yie_low, tra_yie_high, tra_yie_close, tot_vol, daily_change
  FROM records WHERE n_mgs >= 1
)"""

_DEC = r"'^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"

CAST = DISTINCT_RECORDS + rf""",
typed AS (
  SELECT instrument,
         CASE WHEN regexp_full_match(trading_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN TRY_CAST(trading_date AS DATE) END AS trading_date,
         tenure,
         CASE WHEN regexp_full_match(maturity_month, '^-?[0-9]+$') THEN TRY_CAST(maturity_month AS INT) END AS maturity_month,
         CASE WHEN regexp_full_match(maturity_year, '^-?[0-9]+$') THEN TRY_CAST(maturity_year AS INT) END AS maturity_year,
         CASE WHEN instrument = 'mgs' AND regexp_full_match(coupon, {_DEC}) THEN TRY_CAST(coupon AS DOUBLE) END AS coupon,
         CASE WHEN regexp_full_match(tra_yie_low, {_DEC}) THEN TRY_CAST(tra_yie_low AS DOUBLE) END AS tra_yie_low,
         CASE WHEN regexp_full_match(tra_yie_high, {_DEC}) THEN TRY_CAST(tra_yie_high AS DOUBLE) END AS tra_yie_high,
         CASE WHEN regexp_full_match(tra_yie_close, {_DEC}) THEN TRY_CAST(tra_yie_close AS DOUBLE) END AS tra_yie_close,
         CASE WHEN regexp_full_match(tot_vol, {_DEC}) THEN TRY_CAST(tot_vol AS DOUBLE) END AS tot_vol,
         CASE WHEN regexp_full_match(daily_change, {_DEC}) THEN TRY_CAST(daily_change AS DOUBLE) END AS daily_change
  FROM distinct_records WHERE instrument IN ('gii', 'mgs')
)"""

PREPARED = CAST + r""",
kept AS (
  SELECT *, CASE WHEN regexp_full_match(substr(tenure, 1, length(tenure) - 1), '^-?[0-9]+$')
                 THEN TRY_CAST(substr(tenure, 1, length(tenure) - 1) AS INT) END AS tenure_years
  FROM typed WHERE tra_yie_close IS DISTINCT FROM 0.0
),
prepared AS (
  SELECT instrument, trading_date, tenure, tenure_years, maturity_month, maturity_year, coupon,
         tra_yie_low, tra_yie_high, tra_yie_close, tot_vol, daily_change,
         dense_rank() OVER (PARTITION BY instrument ORDER BY trading_date NULLS LAST, tenure_years NULLS LAST)::INT AS sort_rank
  FROM kept
),
gii AS (SELECT * FROM prepared WHERE instrument = 'gii')"""

FEATURES = PREPARED + r""",
features AS (
  SELECT trading_date, tenure, tenure_years, maturity_month, maturity_year,
         tra_yie_low, tra_yie_high, tra_yie_close, tot_vol, daily_change,
         date_trunc('quarter', trading_date)::DATE AS quarter,
         CASE WHEN maturity_month BETWEEN 1 AND 12 AND maturity_year BETWEEN 1 AND 9999
              THEN make_date(maturity_year, maturity_month, 1) END AS maturity_date,
         CASE WHEN maturity_month BETWEEN 1 AND 12 AND maturity_year - tenure_years BETWEEN 1 AND 9999
              THEN make_date(maturity_year - tenure_years, maturity_month, 1) END AS issued_date,
         CASE WHEN maturity_month BETWEEN 1 AND 12
              THEN (maturity_year - year(trading_date) + CASE WHEN maturity_month >= month(trading_date) THEN 1 ELSE 0 END)::INT END
              AS remaining_annual_payments,
         CASE WHEN maturity_month BETWEEN 1 AND 12
              THEN (12 * (maturity_year - year(trading_date)) + maturity_month - month(trading_date))::INT END
              AS remaining_months
  FROM gii
)"""

PARSE_BOND_RESPONSES = "WITH " + SUMMARY + "\nSELECT * FROM summary"

FEED_STATUS_COUNTS = "WITH " + SUMMARY + r"""
SELECT status, count(*) AS fetches, count(*) FILTER (WHERE parsed) AS parsed,
       count(*) FILTER (WHERE NOT parsed) AS unparsed
FROM summary GROUP BY status"""

DROP_EMPTY_MGS_DAYS = "WITH " + SUMMARY + r"""
SELECT fetch_id, request_date FROM summary WHERE parsed AND n_mgs >= 1"""

FLATTEN_BOND_RECORDS = "WITH " + RECORDS + r"""
SELECT fetch_id, instrument, record_index, trading_date, tenure, maturity_month, maturity_year, coupon,
       tra_yie_low, tra_yie_high, tra_yie_close, tot_vol, daily_change
FROM records"""

ORDER_RESPONSES = "WITH " + RECORDS + r""",
kept AS (
  SELECT s.fetch_id, r.trading_date AS first_mgs_date, s.last_updated
  FROM summary s LEFT JOIN records r
    ON r.fetch_id = s.fetch_id AND r.instrument = 'mgs' AND r.record_index = 0
  WHERE s.parsed AND s.n_mgs >= 1
)
SELECT fetch_id, first_mgs_date, last_updated,
       row_number() OVER (ORDER BY first_mgs_date ASC NULLS FIRST, last_updated ASC NULLS FIRST, fetch_id)::INT AS position
FROM kept"""

APPEND_DISTINCT_BONDS = "WITH " + DISTINCT_RECORDS + "\nSELECT * FROM distinct_records"

REFRESH_BONDS = "WITH " + DISTINCT_RECORDS + r"""
SELECT CASE instrument WHEN 'gii' THEN 'government_investment_issues'
                       WHEN 'mgs' THEN 'malaysian_government_securities'
                       ELSE 'short_terms_bills' END AS dataset,
       trading_date, tenure, maturity_month, maturity_year, coupon,
       tra_yie_low, tra_yie_high, tra_yie_close, tot_vol, daily_change
FROM distinct_records"""

BOND_HIGH_WATER_MARK = "WITH " + DISTINCT_RECORDS + r"""
SELECT i.instrument,
       coalesce(max(CASE WHEN regexp_full_match(d.trading_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         THEN TRY_CAST(d.trading_date AS DATE) END), DATE '2006-09-28') AS mark_date
FROM (VALUES ('gii'), ('mgs'), ('bills')) i(instrument)
LEFT JOIN distinct_records d ON d.instrument = i.instrument
GROUP BY i.instrument"""

CAST_BOND_QUOTES = "WITH " + CAST + "\nSELECT * FROM typed"

DROP_ZERO_CLOSE = "WITH " + CAST + "\nSELECT * FROM typed WHERE tra_yie_close IS DISTINCT FROM 0.0"

PREPARE_BOND_QUOTES = "WITH " + PREPARED + "\nSELECT * FROM prepared"

MATURITY_FEATURES = "WITH " + FEATURES + "\nSELECT * FROM features"

QUARTERLY_TENURE_VOLUME = "WITH " + PREPARED + r"""
SELECT tenure, date_trunc('quarter', trading_date)::DATE AS quarter, min(trading_date) AS first_trading_date,
       coalesce(sum(tot_vol), 0)::DOUBLE AS total_volume
FROM gii GROUP BY 1, 2"""

SORT_QUOTES = "WITH " + PREPARED + r""",
vol AS (
  SELECT tenure, date_trunc('quarter', trading_date)::DATE AS quarter, min(trading_date) AS first_trading_date,
         coalesce(sum(tot_vol), 0)::DOUBLE AS total_volume,
         CASE WHEN regexp_full_match(substr(tenure, 1, length(tenure) - 1), '^-?[0-9]+$')
              THEN TRY_CAST(substr(tenure, 1, length(tenure) - 1) AS INT) END AS tenure_years
  FROM gii GROUP BY 1, 2
)
SELECT *, row_number() OVER (ORDER BY tenure_years NULLS LAST, quarter NULLS LAST, tenure NULLS LAST)::INT AS position
FROM vol"""

TENURE_EVENT_WINDOW = "WITH " + PREPARED + r"""
SELECT * FROM gii WHERE tenure = '3Y' AND trading_date BETWEEN DATE '2013-05-01' AND DATE '2013-05-15'"""

TWO_PAYMENTS_LEFT = "WITH " + FEATURES + "\nSELECT * FROM features WHERE remaining_annual_payments = 2"

DISTINCT_TENURES = "WITH " + PREPARED + r"""
SELECT tenure, any_value(tenure_years) AS tenure_years, count(*) AS n_quotes
FROM gii WHERE tenure IS NOT NULL GROUP BY tenure"""

_PAIRS = r"""
cols(i, name) AS (VALUES (0, 'tra_yie_low'), (1, 'tra_yie_high'), (2, 'tra_yie_close'), (3, 'tot_vol'),
                         (4, 'daily_change'), (5, 'remaining_annual_payments'), (6, 'remaining_months')),
vals AS (
  SELECT tenure, [tra_yie_low, tra_yie_high, tra_yie_close, tot_vol, daily_change,
                  remaining_annual_payments::DOUBLE, remaining_months::DOUBLE] AS v
  FROM features
),
matrix AS (
  SELECT {by} a.name AS x, b.name AS y,
         CASE WHEN a.i = b.i THEN
                CASE WHEN regr_count(v[a.i + 1], v[b.i + 1]) >= 2 AND var_pop(v[a.i + 1]) > 0 THEN 1.0 END
              WHEN regr_count(v[a.i + 1], v[b.i + 1]) >= 2 AND regr_sxx(v[a.i + 1], v[b.i + 1]) > 0
                   AND regr_syy(v[a.i + 1], v[b.i + 1]) > 0
              THEN corr(v[a.i + 1], v[b.i + 1]) END AS r
  FROM vals, cols a, cols b
  {where}
  GROUP BY {by} a.name, b.name, a.i, b.i
)"""

BOND_CORRELATIONS = "WITH " + FEATURES + "," + _PAIRS.format(by="", where="") + "\nSELECT x, y, r FROM matrix"

BOND_CORRELATIONS_BY_TENURE = (
    "WITH " + FEATURES + "," + _PAIRS.format(by="tenure,", where="WHERE tenure IS NOT NULL")
    + "\nSELECT tenure, x, y, r FROM matrix"
)

BOND_DESCRIBE = "WITH " + FEATURES + r""",
long AS (
  SELECT m.measure, m.value FROM features,
  LATERAL (VALUES ('tot_vol', tot_vol), ('daily_change', daily_change),
                  ('remaining_annual_payments', remaining_annual_payments::DOUBLE),
                  ('remaining_months', remaining_months::DOUBLE)) m(measure, value)
  WHERE m.value IS NOT NULL
)
SELECT m.measure, count(l.value) AS n, avg(l.value) AS mean, stddev_samp(l.value) AS std, min(l.value) AS min_value,
       quantile_cont(l.value, 0.25) AS q25, quantile_cont(l.value, 0.5) AS q50, quantile_cont(l.value, 0.75) AS q75,
       max(l.value) AS max_value
FROM (VALUES ('tot_vol'), ('daily_change'), ('remaining_annual_payments'), ('remaining_months')) m(measure)
LEFT JOIN long l USING (measure) GROUP BY m.measure"""

MATURITY_YIELD_HISTOGRAM = "WITH " + FEATURES + r""",
binned AS (
  SELECT least(floor(remaining_months / 25.0), 7)::INT AS x_bin, least(floor(tra_yie_low / 0.5), 9)::INT AS y_bin
  FROM features
  WHERE remaining_months BETWEEN 0 AND 200 AND tra_yie_low BETWEEN 0 AND 5
),
grid AS (SELECT x::INT AS x_bin, y::INT AS y_bin FROM range(8) t(x), range(10) u(y))
SELECT g.x_bin, g.y_bin, count(b.x_bin) AS n
FROM grid g LEFT JOIN binned b USING (x_bin, y_bin) GROUP BY g.x_bin, g.y_bin"""

CLOSING_YIELD_BY_TENURE = "WITH " + PREPARED + r"""
SELECT trading_date, tenure, avg(tra_yie_close) AS mean_close, count(*) AS n_quotes FROM gii GROUP BY 1, 2"""

COUPON_BY_TENURE = "WITH " + PREPARED + r"""
SELECT trading_date, tenure, avg(coupon) AS mean_coupon, count(*) AS n_quotes
FROM prepared WHERE instrument = 'mgs' GROUP BY 1, 2"""

YIELD_CURVE = "WITH " + PREPARED + r""",
q AS (
  SELECT date_trunc('quarter', trading_date)::DATE AS quarter,
         avg(tra_yie_close) FILTER (WHERE tenure = '3Y') AS short_mean,
         avg(tra_yie_close) FILTER (WHERE tenure = '10Y') AS long_mean
  FROM gii GROUP BY 1
)
SELECT quarter, short_mean, long_mean, long_mean - short_mean AS spread, long_mean - short_mean < 0 AS inverted FROM q"""

BULK_LOAD_BONDS = "WITH " + CAST + r"""
SELECT instrument, trading_date, tenure,
       CASE WHEN maturity_month BETWEEN 1 AND 12 AND maturity_year BETWEEN 1 AND 9999
            THEN make_date(maturity_year, maturity_month, 1) END AS maturity_date,
       coupon, tra_yie_low, tra_yie_high, tra_yie_close, tot_vol, daily_change
FROM typed"""

PENDING_BOND_DAYS = "WITH " + DISTINCT_RECORDS + r""",
start AS (
  SELECT coalesce(max(CASE WHEN regexp_full_match(trading_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                           THEN TRY_CAST(trading_date AS DATE) END), DATE '2006-09-28') AS mark
  FROM distinct_records WHERE instrument IN ('gii', 'mgs', 'bills')
)
SELECT d::DATE AS day, (DATE '2027-01-10' - d::DATE + 1)::INT AS position
FROM start, generate_series(start.mark, DATE '2027-01-10', INTERVAL 1 DAY) g(d)"""

WRITE_BOND_ENVELOPES = "WITH " + DISTINCT_RECORDS + r"""
SELECT CASE instrument WHEN 'gii' THEN 'government_investment_issues'
                       WHEN 'mgs' THEN 'malaysian_government_securities'
                       ELSE 'short_terms_bills' END AS dataset,
       count(*) AS n_records, min(trading_date) AS first_trading_date, max(trading_date) AS last_trading_date,
       '2027-01-10' AS date_collected, 'Data from 2006-09-29 to 2027-01-10' AS notes
FROM distinct_records GROUP BY 1"""

BOND_QUOTE_REVISIONS = "WITH " + DISTINCT_RECORDS + rf"""
SELECT instrument, trading_date, tenure, maturity_month, maturity_year, count(*) AS n_versions,
       min(CASE WHEN regexp_full_match(tra_yie_close, {_DEC}) THEN TRY_CAST(tra_yie_close AS DOUBLE) END) AS min_close,
       max(CASE WHEN regexp_full_match(tra_yie_close, {_DEC}) THEN TRY_CAST(tra_yie_close AS DOUBLE) END) AS max_close
FROM distinct_records GROUP BY ALL HAVING count(*) > 1"""

YIELD_SPREAD_DAILY = "WITH " + PREPARED + r""",
d AS (
  SELECT trading_date,
         avg(tra_yie_close) FILTER (WHERE tenure = '3Y') AS short_mean,
         avg(tra_yie_close) FILTER (WHERE tenure = '10Y') AS long_mean
  FROM gii GROUP BY 1
)
SELECT trading_date, short_mean, long_mean, long_mean - short_mean AS spread, long_mean - short_mean < 0 AS inverted FROM d"""

# Quotes of each day's newest usable fetch: the greatest update stamp, then the latest fetch.
CURRENT_BOND_QUOTES = "WITH " + RECORDS + r""",
current_fetches AS (
  SELECT fetch_id, request_date FROM (
    SELECT s.fetch_id, s.request_date, row_number() OVER (
      PARTITION BY s.request_date ORDER BY s.last_updated DESC NULLS LAST, d.fetched_at DESC, s.fetch_id DESC) AS rn
    FROM summary s JOIN decoded d USING (fetch_id) WHERE s.parsed AND s.n_mgs >= 1)
  WHERE rn = 1
)
SELECT c.request_date, r.fetch_id, r.instrument, r.record_index, r.trading_date, r.tenure, r.maturity_month, r.maturity_year,
       r.coupon, r.tra_yie_low, r.tra_yie_high, r.tra_yie_close, r.tot_vol, r.daily_change
FROM records r JOIN current_fetches c USING (fetch_id)"""

# Records with a field that can't be read as its type, and which fields those are.
QUARANTINE_BOND_QUOTES = "WITH " + DISTINCT_RECORDS + rf""",
checked AS (
  SELECT *, list_filter([
    CASE WHEN trading_date IS NOT NULL AND (NOT regexp_full_match(trading_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              OR TRY_CAST(trading_date AS DATE) IS NULL) THEN 'trading_date' END,
    CASE WHEN maturity_month IS NULL OR NOT regexp_full_match(maturity_month, '-?[0-9]+') THEN 'maturity_month' END,
    CASE WHEN maturity_year IS NULL OR NOT regexp_full_match(maturity_year, '-?[0-9]+') THEN 'maturity_year' END,
    CASE WHEN instrument = 'mgs' AND NOT regexp_full_match(coupon, {_DEC}) THEN 'coupon' END,
    CASE WHEN NOT regexp_full_match(tra_yie_low, {_DEC}) THEN 'tra_yie_low' END,
    CASE WHEN NOT regexp_full_match(tra_yie_high, {_DEC}) THEN 'tra_yie_high' END,
    CASE WHEN NOT regexp_full_match(tra_yie_close, {_DEC}) THEN 'tra_yie_close' END,
    CASE WHEN NOT regexp_full_match(tot_vol, {_DEC}) THEN 'tot_vol' END,
    CASE WHEN NOT regexp_full_match(daily_change, {_DEC}) THEN 'daily_change' END
  ], lambda x: x IS NOT NULL) AS bad_fields
  FROM distinct_records WHERE instrument IN ('gii', 'mgs')
)
SELECT * FROM checked WHERE len(bad_fields) > 0"""

# Days without a readable response before the latest stored trading date.
BOND_REFETCH_DAYS = "WITH " + DISTINCT_RECORDS + r""",
span AS (
  SELECT least(coalesce(max(CASE WHEN regexp_full_match(trading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 THEN TRY_CAST(trading_date AS DATE) END), DATE '2006-09-28') - 1, DATE '2027-01-10')::DATE AS last_day
  FROM distinct_records
),
days AS (SELECT d::DATE AS day FROM span, generate_series(DATE '2006-09-29', last_day, INTERVAL 1 DAY) g(d)),
tried AS (
  SELECT request_date, count(*) AS attempts, bool_or(parsed) AS delivered,
         max_by(status, (fetched_at, fetch_id)) AS last_status
  FROM decoded GROUP BY 1
)
SELECT day, coalesce(attempts, 0) AS attempts, last_status FROM days LEFT JOIN tried ON day = request_date
WHERE NOT coalesce(delivered, false)"""
