SELECT order_date AS transaction_date, subsidiary, round(sum(purchase_value::DECIMAL(18, 6)), 2)::DOUBLE AS gmv,
       count(*) AS purchase_count, max(snapshot_date) AS last_processed_at
FROM (
    SELECT * FROM (
        SELECT * EXCLUDE (amount) FROM history_row WHERE snapshot_date <> DATE '2023-02-14'
        UNION ALL SELECT * FROM fresh_snapshot
    )
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY purchase_id)
)
GROUP BY ALL
