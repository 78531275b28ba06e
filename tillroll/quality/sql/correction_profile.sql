WITH sent AS (
    SELECT 'purchase' AS source_table, purchase_id AS id, transaction_datetime, seq,
           lag(seq) OVER (PARTITION BY purchase_id, buyer_id, prod_item_id, order_date, release_date, producer_id,
               purchase_partition, prod_item_partition, purchase_total_value, purchase_status ORDER BY seq) AS same_seq
    FROM purchase_seq
    UNION ALL
    SELECT 'product_item', prod_item_id, transaction_datetime, seq,
           lag(seq) OVER (PARTITION BY prod_item_id, prod_item_partition, product_id, item_quantity, purchase_value
               ORDER BY seq)
    FROM item_seq
    UNION ALL
    SELECT 'purchase_extra_info', purchase_id, transaction_datetime, seq,
           lag(seq) OVER (PARTITION BY purchase_id, purchase_partition, subsidiary ORDER BY seq)
    FROM extra_seq
), aged AS (
    SELECT *, transaction_datetime::DATE
              - min(transaction_datetime::DATE) OVER (PARTITION BY source_table, id) AS age_days
    FROM sent
)
SELECT source_table, date_trunc('month', transaction_datetime)::DATE AS event_month,
       CASE WHEN seq = 1 THEN 'first' WHEN same_seq = seq - 1 THEN 'resend' WHEN same_seq IS NULL THEN 'correction'
            ELSE 'reversion' END AS kind,
       count(*) AS event_count, count(DISTINCT id) AS id_count, max(age_days) AS max_age_days
FROM aged
GROUP BY ALL
