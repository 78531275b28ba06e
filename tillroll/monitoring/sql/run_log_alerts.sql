WITH placed AS (
    SELECT *, last_value(if(failed, NULL, run_id) IGNORE NULLS) OVER (PARTITION BY lake_id ORDER BY started_at, run_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS baseline_run_id
    FROM logged_run
)
SELECT r.run_id, r.lake_id, r.snapshot_date, r.started_at, r.baseline_run_id,
       (r.rows_written::HUGEINT - b.rows_written) / nullif(b.rows_written, 0) AS volume_change,
       (r.gmv - b.gmv) / nullif(b.gmv, 0) AS gmv_change,
       r.failed,
       coalesce(r.duration_seconds > 7200, false) AS over_time_limit,
       coalesce(volume_change < -0.1, false) AS volume_drop,
       coalesce(r.rows_discarded >= 5 AND r.rows_discarded > 3 * b.rows_discarded::HUGEINT, false) AS reject_growth,
       coalesce(abs(gmv_change) > 0.1, false) AS gmv_swing,
       r.failed OR over_time_limit OR volume_drop OR reject_growth OR gmv_swing AS alert,
       r.error_message
FROM placed r LEFT JOIN logged_run b ON b.run_id = r.baseline_run_id
