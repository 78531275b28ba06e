WITH required(source_table, column_name) AS (
    SELECT 'purchase', unnest(['purchase_id', 'buyer_id', 'prod_item_id', 'order_date', 'producer_id',
                               'purchase_status', 'transaction_datetime', 'transaction_date'])
    UNION ALL SELECT 'product_item', unnest(['prod_item_id', 'product_id', 'item_quantity', 'purchase_value',
                                             'transaction_datetime', 'transaction_date'])
    UNION ALL SELECT 'purchase_extra_info', unnest(['purchase_id', 'transaction_datetime', 'transaction_date'])
    UNION ALL SELECT 'order_transaction_cost_hist', unnest(['purchase_id', 'transaction_datetime', 'transaction_date'])
), flags AS (
    SELECT 'purchase' AS source_table, transaction_datetime AS stored_at, COLUMNS(*) IS NULL FROM purchase
    UNION ALL BY NAME
    SELECT 'product_item' AS source_table, transaction_datetime AS stored_at, COLUMNS(*) IS NULL FROM product_item
    UNION ALL BY NAME
    SELECT 'purchase_extra_info' AS source_table, transaction_datetime AS stored_at, COLUMNS(*) IS NULL
    FROM purchase_extra_info
    UNION ALL BY NAME
    SELECT 'order_transaction_cost_hist' AS source_table, transaction_datetime AS stored_at, COLUMNS(*) IS NULL
    FROM order_transaction_cost_hist
), cells AS (
    UNPIVOT flags ON COLUMNS(* EXCLUDE (source_table, stored_at)) INTO NAME column_name VALUE is_null
)
SELECT source_table, column_name, count(is_null) AS row_count, count(*) FILTER (is_null) AS null_count,
       100 * null_count / nullif(row_count, 0) AS null_percent, max(stored_at) FILTER (is_null) AS last_null_at
FROM required LEFT JOIN cells USING (source_table, column_name)
GROUP BY source_table, column_name
