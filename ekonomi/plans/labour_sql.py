"""DuckDB SQL stating what the labour reports return, over the delivered tables as views."""

from ..functions.text import ANY_WHITESPACE

_MEASURES = ["lf", "lf_employed", "lf_unemployed", "lf_outside", "p_rate", "ep_ratio", "u_rate"]

LABOUR = "labour AS (\n  SELECT DISTINCT ON (series_id, date) series_id, date,\n" + ",\n".join(
    f"         CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in _MEASURES
) + "\n  FROM labour_force\n)"

MEANS = LABOUR + ",\nmeans AS (\n  SELECT series_id, date,\n" + ",\n".join(
    f"         CASE WHEN count({m}) OVER w{n} = {n} THEN avg({m}) OVER w{n} END AS {m}_ma{n}"
    for m in _MEASURES for n in (3, 12)
) + """
  FROM labour
  WINDOW w3 AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w12 AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)"""

INDICATOR = MEANS + ",\nindicator AS (\n  SELECT series_id, date,\n" + ",\n".join(
    f"         {m}_ma3 - {m}_ma12 AS {m}" for m in _MEASURES
) + "\n  FROM means\n)"

ROLLING_LABOUR_MEANS = "WITH " + MEANS + "\nSELECT * FROM means"

SAHM_INDICATOR = "WITH " + INDICATOR + "\nSELECT * FROM indicator"

FIRST_CROSSING = "WITH " + INDICATOR + """
SELECT series_id, min(date) FILTER (WHERE u_rate >= 0.5) AS crossing_date FROM indicator GROUP BY series_id"""

SAHM_RULE = "WITH " + MEANS + """,
rule AS (
  SELECT series_id, date, u_rate_ma3 AS ma3,
         CASE WHEN count(u_rate_ma3) OVER p = 12 THEN min(u_rate_ma3) OVER p END AS prior_low
  FROM means
  WINDOW p AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT series_id, date, ma3, prior_low, ma3 - prior_low AS sahm_value, ma3 - prior_low >= 0.5 AS triggered FROM rule"""

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in ANY_WHITESPACE) + ")"

SAHM_RULE_BY_AREA = """
WITH series AS (
  SELECT DISTINCT ON (series_id, date) lower(trim(area, """ + _WS + """)) AS area, date,
         CASE WHEN isnan(u_rate) THEN NULL ELSE u_rate END AS u_rate
  FROM labour_force WHERE segment = 'all'
),
rates AS (SELECT area, date, count(u_rate) AS n_series, avg(u_rate) AS u_rate FROM series GROUP BY ALL),
means AS (
  SELECT *, CASE WHEN count(u_rate) OVER w = 3 THEN avg(u_rate) OVER w END AS ma3
  FROM rates WINDOW w AS (PARTITION BY area ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
rule AS (
  SELECT *, CASE WHEN count(ma3) OVER p = 12 THEN min(ma3) OVER p END AS prior_low
  FROM means WINDOW p AS (PARTITION BY area ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT area, date, n_series, u_rate, ma3, prior_low, round(ma3 - prior_low, 6) AS sahm_value,
       round(ma3 - prior_low, 6) >= 0.5 AS triggered
FROM rule"""

RECESSION_INDICATOR = "WITH " + INDICATOR + """,
peaks AS (SELECT series_id, max(u_rate) AS peak_value FROM indicator GROUP BY series_id)
SELECT i.series_id, min(i.date) FILTER (WHERE i.u_rate >= 0.5) AS crossing_date, any_value(p.peak_value) AS peak_value,
       min(i.date) FILTER (WHERE i.u_rate = p.peak_value) AS peak_date, count(DISTINCT i.date) AS n_months
FROM indicator i JOIN peaks p USING (series_id) GROUP BY i.series_id"""
