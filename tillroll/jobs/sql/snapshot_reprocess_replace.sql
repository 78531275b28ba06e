SELECT snapshot_date, transaction_date, count(*) AS row_count, count(DISTINCT purchase_id) AS purchase_count,
       round(sum(purchase_value::DECIMAL(18, 6)), 2)::DOUBLE AS value_sum
FROM (
    SELECT * FROM gmv_purchase_snapshot WHERE snapshot_date <> DATE '2023-02-07'
    UNION ALL SELECT * FROM rebuilt_snapshot WHERE snapshot_date = DATE '2023-02-07'
)
GROUP BY ALL
