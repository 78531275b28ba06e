SELECT * EXCLUDE (amount, state)
FROM (
    SELECT *, (order_date, release_date, purchase_status, purchase_value, subsidiary, transaction_date) AS state
    FROM history_row
)
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY purchase_id ORDER BY snapshot_date)
