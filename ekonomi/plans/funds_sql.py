"""DuckDB SQL stating what the fund reports return, over the delivered tables as views."""

READ_FUND_ENVELOPES = r"""
WITH elems AS (
  SELECT fund, unnest(range(len(data)))::INT AS pos, unnest(data) AS r FROM fund_envelopes
)
SELECT fund, pos, r.year AS year, r.dividend AS dividend, r.bonus AS bonus FROM elems"""

BULK_LOAD_FUNDS = r"""
WITH elems AS (SELECT fund, unnest(data) AS r FROM fund_envelopes)
SELECT regexp_replace(fund, '\.json$', '') AS fund, make_date(r.year, 1, 1) AS year,
       r.dividend AS dividend, r.bonus AS bonus
FROM elems"""

LOAD_FUND_CSV = BULK_LOAD_FUNDS

STAMP_PROVENANCE = r"""
SELECT fund, struct_pack(data_sources := list_transform(meta.data_sources, lambda s, i:
         CASE WHEN i = 1 THEN struct_pack(name := s.name, url := s.url, date_collected := '2027-01-10',
                                          notes := 'Data from 2006-09-29 to 2027-01-10')
              ELSE s END)) AS meta
FROM fund_envelopes"""

FUND_RETURN_SUMMARY = r"""
WITH elems AS (SELECT regexp_replace(fund, '\.json$', '') AS fund, unnest(data) AS r FROM fund_envelopes),
rows AS (SELECT fund, r.year AS year, r.dividend AS dividend, r.bonus AS bonus FROM elems)
SELECT fund, count(DISTINCT year) AS n_years, min(year) AS first_year, max(year) AS last_year,
       avg(dividend) AS mean_dividend, stddev_samp(dividend) AS std_dividend,
       arg_min(year, (-dividend, year)) FILTER (WHERE dividend IS NOT NULL) AS best_year,
       arg_min(year, (dividend, year)) FILTER (WHERE dividend IS NOT NULL) AS worst_year,
       count(DISTINCT year) FILTER (WHERE bonus > 0) AS bonus_years
FROM rows GROUP BY fund"""
