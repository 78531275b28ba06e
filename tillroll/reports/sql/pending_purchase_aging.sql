SELECT purchase_id,
       CASE WHEN item_at IS NOT NULL THEN 'subsidiary'
            WHEN subsidiary IS NOT NULL THEN 'item' ELSE 'both' END AS waiting_for,
       producer_id, order_date, amount::DOUBLE AS purchase_value, first_seen_at,
       DATE '2023-02-15' - first_seen_at::DATE AS days_waiting
FROM linked_purchase
WHERE release_date IS NOT NULL AND purchase_status = 'APROVADA' AND (subsidiary IS NULL OR item_at IS NULL)
