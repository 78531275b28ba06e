WITH items AS (
    SELECT prod_item_id, prod_item_id IS NULL OR product_id IS NULL OR item_quantity IS NULL AS has_null,
           CASE WHEN has_null THEN 'null_required'
                WHEN row_number() OVER (PARTITION BY has_null, prod_item_id) > 1 THEN 'superseded'
                ELSE 'loaded' END AS outcome
    FROM product_item
), screened AS (
    SELECT *, CASE WHEN purchase_id IS NULL OR buyer_id IS NULL OR prod_item_id IS NULL OR order_date IS NULL
                       OR producer_id IS NULL THEN 'null_required'
                   WHEN length(purchase_status) > 20 THEN 'too_long' END AS fault
    FROM purchase
), purchases AS (
    SELECT purchase_id,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN row_number() OVER (PARTITION BY fault, purchase_id
                    ORDER BY transaction_datetime DESC, buyer_id DESC, prod_item_id DESC) > 1 THEN 'superseded'
                WHEN prod_item_id IN (SELECT prod_item_id FROM items WHERE outcome = 'loaded') THEN 'loaded'
                ELSE 'orphan' END AS outcome
    FROM screened
), details AS (
    SELECT source_table,
           CASE WHEN purchase_id IS NULL THEN 'null_required'
                WHEN length(subsidiary) > 100 THEN 'too_long'
                WHEN purchase_id IN (SELECT purchase_id FROM purchases WHERE outcome = 'loaded') THEN 'loaded'
                ELSE 'orphan' END AS outcome
    FROM (
        SELECT 'purchase_extra_info' AS source_table, purchase_id, subsidiary FROM purchase_extra_info
        UNION ALL SELECT 'order_transaction_cost_hist', purchase_id, NULL FROM order_transaction_cost_hist
    )
)
SELECT source_table, outcome, count(*) AS row_count
FROM (
    SELECT source_table, outcome FROM details
    UNION ALL SELECT 'purchase', outcome FROM purchases
    UNION ALL SELECT 'product_item', outcome FROM items
)
GROUP BY ALL
