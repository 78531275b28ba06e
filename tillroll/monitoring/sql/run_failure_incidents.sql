WITH numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY lake_id ORDER BY started_at, run_id) AS successes,
           bool_and(failed) OVER (PARTITION BY lake_id, snapshot_date) AS is_lost
    FROM logged_run
), incidents AS (
    SELECT lake_id, successes, first(run_id ORDER BY started_at, run_id) AS first_run_id, min(started_at) AS opened_at,
           count(*) AS failed_runs, count(DISTINCT snapshot_date) AS affected_dates,
           count(DISTINCT snapshot_date) FILTER (is_lost) AS lost_dates
    FROM numbered WHERE failed GROUP BY ALL
)
SELECT i.* EXCLUDE (successes),
       (SELECT error_message FROM numbered f
        WHERE f.failed AND f.lake_id = i.lake_id AND f.successes = i.successes AND error_message IS NOT NULL
        GROUP BY error_message ORDER BY count(*) DESC, error_message LIMIT 1) AS main_error,
       r.run_id AS recovery_run_id, (epoch_us(r.finished_at) - epoch_us(opened_at)) / 1e6 AS recovery_seconds
FROM incidents i LEFT JOIN (SELECT * FROM numbered WHERE NOT failed) r
    ON r.lake_id = i.lake_id AND r.successes = i.successes + 1
