"""DuckDB reference queries for the series jobs."""

MINE_SERIES = r"""
WITH numbered AS (
    SELECT row_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM mine_rows),
texts AS (
    SELECT row_id, cell.mine AS series, replace(trim(cell.reading, ' '), ',', '.') AS text
    FROM numbered WHERE cell.mine IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY row_id, cell.mine)),
readings AS (
    SELECT row_id, series,
           if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) AS value
    FROM texts),
totals AS (
    SELECT row_id, 'total' AS series,
           coalesce(sum(value ORDER BY list_position([c.mine FOR c IN cells], readings.series)), 0)
    FROM mine_rows LEFT JOIN readings USING (row_id) GROUP BY row_id)
SELECT sheet_id, series, row_id,
       row_number() OVER (PARTITION BY sheet_id, series ORDER BY row_id) - 1 AS point_no,
       if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}'),
          try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']),
          NULL) AS measured_at,
       value
FROM (FROM readings WHERE series != 'total' UNION ALL FROM totals) JOIN mine_rows USING (row_id)"""

ROW_TOTAL = f"""
SELECT sheet_id, row_id, measured_at, max(value) FILTER (series = 'total') AS total,
       count(value) FILTER (series != 'total')::INT AS mines
FROM ({MINE_SERIES}) GROUP BY ALL"""

SERIES_STATISTICS = f"""
SELECT sheet_id, series, count(value) AS value_count, avg(value) AS mean,
       stddev_samp(value) * (min(value) < max(value))::INT AS std,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, q3 - q1 AS iqr
FROM ({MINE_SERIES}) GROUP BY sheet_id, series"""


def build_moving_average_sql(window: int) -> str:
    return f"""
    SELECT *, if(count(value) OVER frame = {window}, avg(value) OVER frame, NULL) AS full_average,
           avg(value) OVER frame AS partial_average
    FROM ({MINE_SERIES})
    WINDOW frame AS (PARTITION BY sheet_id, series ORDER BY row_id ROWS {window - 1} PRECEDING)"""


MOVING_AVERAGES = (
    f"SELECT * EXCLUDE (point_no, measured_at) FROM ({build_moving_average_sql(7)})"
)
