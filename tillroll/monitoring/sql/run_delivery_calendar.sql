WITH calendar AS (
    SELECT lake_id,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM logged_run GROUP BY lake_id
), days AS (
    SELECT lake_id, snapshot_date, count(run_id) AS run_count, count(*) FILTER (NOT failed) AS success_count,
           min(finished_at) FILTER (NOT failed) AS delivered_at, snapshot_date + INTERVAL 32 HOUR AS due
    FROM calendar LEFT JOIN logged_run USING (lake_id, snapshot_date) GROUP BY lake_id, snapshot_date
)
SELECT * EXCLUDE (due),
       CASE WHEN run_count = 0 THEN 'missed' WHEN delivered_at IS NULL THEN 'undelivered'
            WHEN delivered_at <= due THEN 'on_time' ELSE 'late' END AS outcome,
       (SELECT max(e.snapshot_date) FROM days e
        WHERE e.lake_id = d.lake_id AND e.snapshot_date <= d.snapshot_date AND e.delivered_at <= d.due
       ) AS newest_available
FROM days d
