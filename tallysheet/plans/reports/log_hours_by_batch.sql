-- Logged, core and other hours per batch.
SELECT batch, entry_count, if(isfinite(COLUMNS('_hours$')), COLUMNS('_hours$'), NULL)
FROM (
    SELECT
        batch, count(*) AS entry_count, sum(raw_logged_min) / 60 AS logged_hours,
        sum(raw_core_min) / 60 AS core_hours, sum(raw_other_min) / 60 AS other_hours
    FROM entries GROUP BY ALL
)
