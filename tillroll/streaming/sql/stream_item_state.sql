SELECT prod_item_id, product_id, item_quantity, amount::DOUBLE AS purchase_value, transaction_datetime,
       seq AS event_count
FROM item_seq
QUALIFY seq = max(seq) OVER (PARTITION BY prod_item_id)
