"""DuckDB reference SQL for the expected output of the date layout inference jobs."""

INFERRED_SHEET_DATES = r"""
WITH layouts (layout, rank, shape) AS (VALUES
    ('YMD', 1, '\d{4}#\d\d?#\d\d?'),
    ('MDY', 2, '\d\d?#\d\d?#\d{4}'),
    ('DMY', 3, '\d\d?#\d\d?#\d{4}')),
readings AS (
    SELECT row_id, sheet_id, layout, rank, CASE layout
        WHEN 'YMD' THEN try_strptime(dashed, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        WHEN 'MDY' THEN try_strptime(dashed, ['%m-%d-%Y', '%m-%d-%Y %H:%M:%S'])
        ELSE try_strptime(dashed, ['%d-%m-%Y', '%d-%m-%Y %H:%M:%S']) END AS measured_at
    FROM (SELECT *, translate(date_text, '/.', '--') AS dashed FROM mine_rows), layouts,
        (VALUES ('-'), ('/'), ('\.')) AS marks (mark)
    WHERE regexp_full_match(
            date_text, replace(shape, '#', mark) || '( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND year(measured_at) BETWEEN 1678 AND 2261),
votes AS (SELECT sheet_id, layout, rank, count(*) AS fits FROM readings GROUP BY ALL),
chosen AS (
    SELECT sheet_id, arg_min(layout, rank) AS layout, count(*) > 1 AS ambiguous
    FROM (FROM votes QUALIFY fits = max(fits) OVER (PARTITION BY sheet_id)) GROUP BY ALL)
SELECT row_id, sheet_id, layout, coalesce(ambiguous, false) AS ambiguous, measured_at
FROM mine_rows LEFT JOIN chosen USING (sheet_id)
    LEFT JOIN readings USING (row_id, sheet_id, layout)"""
