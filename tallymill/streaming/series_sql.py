"""DuckDB reference queries for the final results of the sheet streaming jobs."""

from tallymill.plans.series_sql import MINE_SERIES

ZSCORE_ALERTS = f"""
SELECT sheet_id, series, row_id, value, count(*) OVER past AS history_count,
       if(min(value) OVER past < max(value) OVER past,
          (value - avg(value) OVER past) / stddev_samp(value) OVER past, NULL) AS z
FROM ({MINE_SERIES}) JOIN mine_rows USING (sheet_id, row_id)
WHERE value IS NOT NULL
WINDOW past AS (PARTITION BY sheet_id, series ORDER BY received_at, row_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 7 AND abs(z) > 2 + 1e-9"""
