"""DuckDB reference queries for the jobs in ``measurements``."""

MEAN_BY_GEAR_SQL = """
SELECT *, (row_number() OVER (ORDER BY avg_hp DESC NULLS LAST, gear NULLS LAST))::INT AS rank
FROM (
    SELECT CASE WHEN NOT isnan(gear) THEN gear END AS gear, count(*) AS cars,
           avg(hp) FILTER (NOT isnan(hp)) AS avg_hp, avg(disp) FILTER (NOT isnan(disp)) AS avg_disp
    FROM car_specs GROUP BY 1
)
"""

MEAN_SD_SQL = """
SELECT count(hp) AS n, avg(hp) AS mean, stddev_samp(hp) AS sd FROM car_specs WHERE NOT isnan(hp)
"""
