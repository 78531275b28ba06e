SELECT child_table, missing_id, count(*) AS event_count, min(transaction_datetime) AS first_seen_at,
       max(transaction_datetime) AS last_seen_at
FROM (
    SELECT 'purchase' AS child_table, prod_item_id AS missing_id, transaction_datetime
    FROM purchase ANTI JOIN product_item USING (prod_item_id)
    UNION ALL
    SELECT 'purchase_extra_info', purchase_id, transaction_datetime
    FROM purchase_extra_info ANTI JOIN purchase USING (purchase_id)
    UNION ALL
    SELECT 'order_transaction_cost_hist', purchase_id, transaction_datetime
    FROM order_transaction_cost_hist ANTI JOIN purchase USING (purchase_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
