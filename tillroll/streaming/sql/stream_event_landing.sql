WITH judged AS (
    SELECT *, purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL AS is_valid,
           count(*) AS copies
    FROM purchase
    GROUP BY ALL
)
SELECT transaction_date, count(*) FILTER (is_valid) AS landed_rows,
       count(DISTINCT purchase_id) FILTER (is_valid) AS purchase_count,
       sum(if(is_valid, 0, copies))::BIGINT AS quarantined_rows
FROM judged
GROUP BY ALL
