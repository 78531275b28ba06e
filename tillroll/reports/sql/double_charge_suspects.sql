SELECT purchase_id, lag(purchase_id) OVER by_start AS previous_purchase_id, buyer_id, product_id,
       (epoch_us(first_seen_at) - epoch_us(lag(first_seen_at) OVER by_start)) / 1e6 AS gap_seconds,
       amount::DOUBLE AS purchase_value
FROM linked_purchase
WHERE in_gmv AND buyer_id IS NOT NULL AND product_id IS NOT NULL
WINDOW by_start AS (PARTITION BY buyer_id, product_id ORDER BY first_seen_at, purchase_id)
QUALIFY gap_seconds <= 3600
