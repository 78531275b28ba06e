SELECT producer_id, product_id, sum(amount)::DOUBLE AS total_revenue
FROM paid_sale
GROUP BY producer_id, product_id
QUALIFY row_number() OVER (PARTITION BY producer_id ORDER BY total_revenue DESC NULLS LAST, product_id NULLS LAST) <= 2
