WITH paused AS (
    SELECT purchase_id, transaction_datetime,
           transaction_datetime
               - lag(transaction_datetime) OVER (PARTITION BY purchase_id ORDER BY transaction_datetime)
               > INTERVAL 30 MINUTE AS after_long_pause
    FROM purchase
    WHERE purchase_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_long_pause) OVER (PARTITION BY purchase_id ORDER BY transaction_datetime) AS burst
    FROM paused
)
SELECT purchase_id, min(transaction_datetime) AS first_event_at, max(transaction_datetime) AS last_event_at,
       count(*) AS event_count
FROM numbered
GROUP BY purchase_id, burst
HAVING event_count >= 6
