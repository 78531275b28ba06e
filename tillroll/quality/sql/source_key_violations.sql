WITH variants AS (
    SELECT 'purchase' AS source_table, purchase_id AS entity_id, transaction_datetime, copies
    FROM (SELECT * EXCLUDE (transaction_date), count(*) AS copies FROM valid_purchase GROUP BY ALL)
    UNION ALL
    SELECT 'product_item', prod_item_id, transaction_datetime, copies
    FROM (SELECT * EXCLUDE (transaction_date), count(*) AS copies FROM valid_item GROUP BY ALL)
    UNION ALL
    SELECT 'purchase_extra_info', purchase_id, transaction_datetime, copies
    FROM (SELECT * EXCLUDE (transaction_date), count(*) AS copies FROM valid_extra GROUP BY ALL)
)
SELECT source_table, entity_id, transaction_datetime, sum(copies)::BIGINT AS event_count, count(*) AS variant_count,
       transaction_datetime = max(transaction_datetime) OVER (PARTITION BY source_table, entity_id) AS is_newest
FROM variants
GROUP BY source_table, entity_id, transaction_datetime
QUALIFY variant_count > 1
