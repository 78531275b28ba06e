SELECT producer_id, sum(amount)::DOUBLE AS total_revenue
FROM paid_sale
WHERE year(release_date) = 2021
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, producer_id NULLS LAST
LIMIT 50
