SELECT * FROM (
    SELECT 'purchase' AS source_table, purchase_id AS entity_id, transaction_datetime,
           concat_ws(',', if(purchase_id IS NULL, 'null_purchase_id', NULL),
                     if(order_date IS NULL, 'null_order_date', NULL),
                     if(purchase_status IS NULL, 'null_purchase_status', NULL)) AS reasons
    FROM purchase
    UNION ALL
    SELECT 'product_item', prod_item_id, transaction_datetime,
           concat_ws(',', if(prod_item_id IS NULL, 'null_prod_item_id', NULL),
                     if(purchase_value IS NULL, 'null_purchase_value', NULL),
                     if(purchase_value <= 0, 'non_positive_value', NULL))
    FROM product_item
    UNION ALL
    SELECT 'purchase_extra_info', purchase_id, transaction_datetime, if(purchase_id IS NULL, 'null_purchase_id', '')
    FROM purchase_extra_info
)
WHERE reasons <> ''
