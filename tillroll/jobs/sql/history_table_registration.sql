SELECT transaction_date, count(*) AS row_count, count(DISTINCT snapshot_date) AS snapshot_count,
       max(snapshot_date) AS last_snapshot_date, round(sum(purchase_value::DECIMAL(18, 6)), 2)::DOUBLE AS value_sum
FROM gmv_purchase_snapshot
GROUP BY ALL
