WITH ranks AS (
    SELECT date_trunc('month', release_date)::DATE AS release_month, producer_id, sum(amount)::DOUBLE AS total_revenue,
           row_number() OVER (PARTITION BY release_month
                              ORDER BY sum(amount) DESC NULLS LAST, producer_id) AS revenue_rank
    FROM paid_sale
    WHERE producer_id IS NOT NULL
    GROUP BY release_month, producer_id
)
SELECT r.*, p.revenue_rank AS previous_rank
FROM ranks r
LEFT JOIN ranks p ON p.producer_id = r.producer_id AND p.release_month + INTERVAL 1 MONTH = r.release_month
WHERE r.revenue_rank <= 50
