SELECT order_date AS transaction_date, subsidiary, round(sum(amount), 2)::DOUBLE AS gmv, count(*) AS purchase_count,
       snapshot_date AS last_processed_at
FROM history_row
WHERE snapshot_date = (SELECT max(snapshot_date) FROM gmv_purchase_snapshot)
GROUP BY ALL
