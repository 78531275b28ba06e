SELECT order_date AS transaction_date, subsidiary, round(sum(amount), 2)::DOUBLE AS gmv, count(*) AS purchase_count
FROM (
    SELECT * FROM history_row WHERE snapshot_date <= DATE '2023-01-31'
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY purchase_id)
) known
WHERE known.transaction_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
GROUP BY ALL
