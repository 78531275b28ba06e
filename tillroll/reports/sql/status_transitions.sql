WITH stays AS (
    SELECT purchase_id, purchase_status, transaction_datetime FROM purchase_moment
    QUALIFY purchase_status
        IS DISTINCT FROM lag(purchase_status) OVER (PARTITION BY purchase_id ORDER BY transaction_datetime)
), moves AS (
    SELECT purchase_id, purchase_status AS from_status, lead(purchase_status) OVER in_time AS to_status,
           (epoch_us(lead(transaction_datetime) OVER in_time) - epoch_us(transaction_datetime)) / 1e6 AS stayed
    FROM stays
    WINDOW in_time AS (PARTITION BY purchase_id ORDER BY transaction_datetime)
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT purchase_id) AS purchase_count,
       avg(stayed) AS mean_seconds, median(stayed) AS median_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
