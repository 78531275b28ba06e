SELECT order_date AS transaction_date, subsidiary, round(sum(purchase_value::DECIMAL(18, 6)), 2)::DOUBLE AS gmv,
       count(*) AS purchase_count
FROM (
    SELECT DISTINCT ON (purchase_id) * FROM gmv_purchase_snapshot
    WHERE snapshot_date <= DATE '2023-01-31' AND transaction_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
    ORDER BY ALL DESC NULLS LAST
)
GROUP BY ALL
