"""DuckDB reference queries for the outlier jobs with their default settings."""

from tallymill.plans.sales_sql import CLEAN_ORDERS
from tallymill.plans.series_sql import (
    MINE_SERIES,
    SERIES_STATISTICS,
    build_moving_average_sql,
)

_POINT = "sheet_id, series, row_id, measured_at, value"
_DESCRIBED = f"FROM ({MINE_SERIES}) JOIN ({SERIES_STATISTICS}) USING (sheet_id, series)"


def _outside_fences(factor: str) -> str:
    return f"greatest(q1 - {factor} * iqr - value, value - q3 - {factor} * iqr) > 1e-9 * iqr"


def _far_from_average(threshold: str) -> str:
    deviation_expr = "abs(value - full_average) / full_average"
    return f"if(abs(full_average) <= 1e-9, value != 0, {deviation_expr} > {threshold} + 1e-9)"


def _moving_average_outliers(window: int, threshold: str) -> str:
    return f"""
    SELECT {_POINT}, if(abs(full_average) <= 1e-9, 0, full_average) AS average,
           abs(value - average) / nullif(average, 0) AS distance
    FROM ({build_moving_average_sql(window)}) WHERE {_far_from_average(threshold)}"""


OUTLIERS_IQR = f"""
SELECT {_POINT}, q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
{_DESCRIBED} WHERE {_outside_fences("1.5")}"""

OUTLIERS_ZSCORE = f"""
SELECT {_POINT}, (value - mean) / nullif(std, 0) AS z {_DESCRIBED} WHERE abs(z) > 2 + 1e-9"""

OUTLIERS_MOVING_AVERAGE = _moving_average_outliers(7, "0.15")

DETECT_OUTLIERS = _moving_average_outliers(14, "0.25")

THRESHOLD_SWEEP = f"""
WITH points AS (FROM ({build_moving_average_sql(14)}) JOIN ({SERIES_STATISTICS}) USING (sheet_id, series)),
trials AS (
    SELECT *, 'iqr' AS method, 10 AS scale, unnest(range(1, 101)) AS step FROM points
    UNION ALL SELECT *, 'zscore', 10, unnest(range(0, 101)) FROM points
    UNION ALL SELECT *, 'moving_average', 100, unnest(range(1, 101)) FROM points)
SELECT sheet_id, method, step::INT AS step, step / scale AS threshold,
       count(*) FILTER (CASE method
           WHEN 'iqr' THEN {_outside_fences("(step / scale)")}
           WHEN 'zscore' THEN abs(value - mean) / nullif(std, 0) > step / scale + 1e-9
           ELSE {_far_from_average("step / scale")} END) AS flagged
FROM trials GROUP BY sheet_id, method, step, scale"""

OUTLIER_CONTEXT_ROWS = f"""
WITH context AS (
    SELECT row_id,
           coalesce(list(series ORDER BY series) FILTER (series != 'total'), []) AS mines,
           coalesce(list(value ORDER BY series) FILTER (series != 'total'), []) AS readings,
           max(value) FILTER (series = 'total') AS total
    FROM ({MINE_SERIES}) GROUP BY row_id)
SELECT {_POINT}, mines, readings, total FROM ({OUTLIERS_IQR}) JOIN context USING (row_id)"""

TOTAL_OUTLIER_DRIVERS = f"""
WITH points AS ({_DESCRIBED}),
totals AS (
    SELECT sheet_id, row_id, value AS total, if(value >= median, 'Spike', 'Drop') AS kind
    FROM points WHERE series = 'total' AND {_outside_fences("1.5")}),
mines AS (
    SELECT row_id, series, coalesce(value, 0) - median AS deviation,
           if(kind = 'Spike', deviation, -deviation) AS push
    FROM points JOIN totals USING (row_id) WHERE series != 'total' AND median IS NOT NULL),
strongest AS (FROM mines QUALIFY max(push) OVER (PARTITION BY row_id) - push <= 1e-9)
SELECT sheet_id, row_id, total, kind, min(series) AS driver, arg_min(deviation, series) AS deviation
FROM totals LEFT JOIN strongest USING (row_id) GROUP BY ALL"""

BOOK_DEMAND_SPIKES = f"""
WITH days AS (
    SELECT dataset, book_id, order_date, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM ({CLEAN_ORDERS}) WHERE book_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT *, (units - avg(units) OVER book) / nullif(stddev_samp(units) OVER book, 0) AS z,
       if(units >= median(units) OVER book, 'Spike', 'Drop') AS kind
FROM days WINDOW book AS (PARTITION BY dataset, book_id) QUALIFY abs(z) > 2 + 1e-9"""

EVENT_VALUE_OUTLIERS = f"""
WITH usable AS (FROM events WHERE user_id IS NOT NULL AND isfinite(value)),
users AS (
    SELECT user_id, avg(value) AS mean,
           if(min(value) < max(value), stddev_samp(value), NULL) AS std,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, q3 - q1 AS iqr
    FROM usable GROUP BY user_id)
SELECT event_id, user_id, value, {_outside_fences("1.5")} AS by_iqr,
       coalesce(abs(value - mean) / std > 2 + 1e-9, false) AS by_zscore
FROM usable JOIN users USING (user_id) WHERE by_iqr OR by_zscore"""
