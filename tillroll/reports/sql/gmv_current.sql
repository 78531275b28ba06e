SELECT order_date AS transaction_date, subsidiary, round(sum(amount), 2)::DOUBLE AS gmv, count(*) AS purchase_count,
       max(snapshot_date) AS last_processed_at
FROM newest_row
GROUP BY ALL
