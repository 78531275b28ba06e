SELECT purchase_id, buyer_id, producer_id, prod_item_id, order_date, release_date, purchase_status, product_id,
       item_quantity, amount::DOUBLE AS purchase_value, subsidiary,
       item_at IS NOT NULL AS has_item, extra_at IS NOT NULL AS has_extra_info, in_gmv,
       greatest(transaction_datetime, item_at, extra_at) AS last_event_at
FROM linked_purchase
