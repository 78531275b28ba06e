SELECT purchase_id, date_trunc('month', order_date)::DATE AS order_month, subsidiary, purchase_value,
       count(*) OVER (PARTITION BY order_month, subsidiary) AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight
FROM history_row
WHERE snapshot_date = DATE '2023-01-31'
QUALIFY row_number() OVER (PARTITION BY order_month, subsidiary ORDER BY sha256(purchase_id::VARCHAR)) <= 20
