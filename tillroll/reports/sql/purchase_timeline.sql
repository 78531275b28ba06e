SELECT purchase_id, since AS valid_from, lead(since) OVER (PARTITION BY purchase_id ORDER BY since) - 1 AS valid_to,
       order_date, release_date, purchase_status, amount::DOUBLE AS purchase_value, subsidiary
FROM (
    SELECT *, struct_pack(order_date, release_date, purchase_status, amount, subsidiary) AS state FROM linked_span
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY purchase_id ORDER BY since)
)
