WITH stored AS (
    SELECT snapshot_date AS stored_on, transaction_date, count(*) AS purchases, round(sum(amount), 2)::DOUBLE AS gmv
    FROM history_row GROUP BY ALL
)
SELECT snapshot_date, transaction_date,
       max(stored_on) FILTER (stored_on < snapshot_date) AS last_seen_on,
       min(stored_on) FILTER (stored_on >= snapshot_date) AS back_on,
       arg_max_null(purchases, stored_on) FILTER (stored_on < snapshot_date) AS expected_purchases,
       arg_max_null(gmv, stored_on) FILTER (stored_on < snapshot_date) AS expected_gmv
FROM history_run, stored
GROUP BY snapshot_date, transaction_date
HAVING last_seen_on IS NOT NULL AND back_on > snapshot_date
    OR back_on IS NULL AND last_seen_on = (SELECT max(previous_date) FROM history_run)
