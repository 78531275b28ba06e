SELECT * EXCLUDE (amount), min(snapshot_date) OVER (PARTITION BY purchase_id) AS first_snapshot_date
FROM history_row
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY purchase_id)
