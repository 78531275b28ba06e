SELECT source_table, event_day, count(*) AS rows_received,
       count(*) FILTER (event_day <> transaction_date) AS rows_misfiled,
       greatest(max(event_day - transaction_date), 0) AS most_days_behind,
       greatest(max(transaction_date - event_day), 0) AS most_days_ahead
FROM (
    SELECT 'purchase' AS source_table, transaction_datetime::DATE AS event_day, transaction_date FROM purchase
    UNION ALL SELECT 'product_item', transaction_datetime::DATE, transaction_date FROM product_item
    UNION ALL SELECT 'purchase_extra_info', transaction_datetime::DATE, transaction_date FROM purchase_extra_info
    UNION ALL
    SELECT 'order_transaction_cost_hist', transaction_datetime::DATE, transaction_date FROM order_transaction_cost_hist
)
GROUP BY ALL HAVING rows_misfiled > 0
