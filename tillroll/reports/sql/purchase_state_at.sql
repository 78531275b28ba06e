SELECT * EXCLUDE (amount), snapshot_date = max(snapshot_date) OVER () AS still_listed
FROM history_row
WHERE snapshot_date <= DATE '2023-02-05'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY purchase_id)
