-- Entries more than six median absolute deviations from their worker's median.
SELECT
    log_id, worker_id, logged_min AS total_minutes, median_minutes,
    median(abs(logged_min - median_minutes)) OVER worker AS mad_minutes,
    if(logged_min > median_minutes, 'high', 'low') AS direction
FROM (SELECT *, median(logged_min) OVER (PARTITION BY worker_id) AS median_minutes FROM entries WHERE worker_id != '')
WINDOW worker AS (PARTITION BY worker_id)
QUALIFY count(*) OVER worker >= 20 AND mad_minutes > 0 AND abs(logged_min - median_minutes) > 6 * mad_minutes
