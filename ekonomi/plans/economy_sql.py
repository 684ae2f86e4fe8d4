"""DuckDB SQL stating what the overviews return, over the delivered tables as views."""

from . import bonds_sql, labour_sql, prices_sql

_PRICES = prices_sql.FIRST + r""",
positive AS (SELECT * FROM first_rows WHERE price > 0 AND NOT isnan(price))"""

ECONOMY_BY_MONTH = "WITH " + bonds_sql.PREPARED + "," + _PRICES + r""",
labour AS (SELECT date_trunc('month', date)::DATE AS month, u_rate, sahm_value, triggered FROM (""" + labour_sql.SAHM_RULE_BY_AREA + r""")
           WHERE area = 'national'),
curve AS (
  SELECT date_trunc('month', trading_date)::DATE AS month, avg(tra_yie_close) FILTER (WHERE tenure = '3Y') AS yield_3y,
         avg(tra_yie_close) FILTER (WHERE tenure = '10Y') AS yield_10y
  FROM gii WHERE tenure IN ('3Y', '10Y') AND tra_yie_close IS NOT NULL AND trading_date IS NOT NULL GROUP BY 1
),
obs AS (SELECT 0 AS s, 0 AS g, date_trunc('month', date)::DATE AS month, item_code, price FROM positive),""" + prices_sql.CHAINED_INDEX + r"""
SELECT month, u_rate, sahm_value, triggered, yield_3y, yield_10y, yield_10y - yield_3y AS spread, price_index
FROM labour FULL JOIN curve USING (month) FULL JOIN (SELECT month, price_index FROM chained) USING (month)"""

INVESTMENT_SCORECARD = "WITH " + bonds_sql.PREPARED + "," + _PRICES + r""",
returns AS (SELECT fund, unnest(data) AS r, unnest(range(len(data)))::INT AS pos FROM fund_envelopes),
yields AS (SELECT year(trading_date) AS y, avg(tra_yie_close) AS bond_yield FROM gii WHERE tenure = '10Y' GROUP BY 1),
means AS (SELECT year(date) AS y, item_code, avg(price) AS p FROM positive GROUP BY ALL),
rises AS (SELECT a.y, 100 * (exp(avg(ln(a.p / b.p))) - 1) AS inflation FROM means a JOIN means b ON a.item_code = b.item_code AND a.y = b.y + 1 GROUP BY 1)
SELECT fund, pos, r.year AS year, r.dividend + r.bonus AS total_return, bond_yield, r.dividend + r.bonus - bond_yield AS excess_return,
       inflation, 100 * ((1 + (r.dividend + r.bonus) / 100) / (1 + inflation / 100) - 1) AS real_return
FROM returns LEFT JOIN yields y ON y.y = r.year LEFT JOIN rises i ON i.y = r.year"""
