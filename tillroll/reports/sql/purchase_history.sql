WITH numbered AS (
    SELECT *, run_number - row_number() OVER (
        PARTITION BY purchase_id, order_date, release_date, purchase_status, purchase_value, subsidiary
        ORDER BY snapshot_date) AS island
    FROM history_row JOIN history_run USING (snapshot_date)
)
SELECT purchase_id, row_number() OVER (PARTITION BY purchase_id ORDER BY min(snapshot_date)) AS version,
       min(snapshot_date) AS first_snapshot_date, max(snapshot_date) AS last_snapshot_date, count(*) AS snapshot_count,
       order_date, release_date, purchase_status, purchase_value, subsidiary,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM history_run) AS is_current
FROM numbered
GROUP BY purchase_id, island, order_date, release_date, purchase_status, purchase_value, subsidiary
