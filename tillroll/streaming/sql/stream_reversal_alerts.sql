SELECT purchase_id, transaction_datetime AS reversed_at, purchase_status AS new_status, producer_id,
       lag(transaction_datetime) OVER in_time AS last_approved_at
FROM purchase_moment
WINDOW in_time AS (PARTITION BY purchase_id ORDER BY transaction_datetime)
QUALIFY purchase_status IN ('CANCELADA', 'REEMBOLSADA') AND lag(purchase_status) OVER in_time = 'APROVADA'
