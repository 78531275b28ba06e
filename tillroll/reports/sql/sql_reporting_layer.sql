SELECT 'gmv_current' AS report, order_date, subsidiary, NULL::BIGINT AS producer_id, NULL::BIGINT AS product_id,
       round(sum(amount), 2)::DOUBLE AS amount
FROM newest_row GROUP BY order_date, subsidiary
UNION ALL
SELECT 'gmv_as_of', order_date, subsidiary, NULL, NULL, round(sum(purchase_value::DECIMAL(18, 6)), 2)::DOUBLE
FROM (
    SELECT * FROM gmv_purchase_snapshot
    WHERE snapshot_date <= DATE '2023-01-31' AND transaction_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY snapshot_date DESC, order_date DESC,
        release_date DESC, purchase_status DESC, purchase_value DESC NULLS LAST, subsidiary DESC) = 1
) GROUP BY order_date, subsidiary
UNION ALL (
    SELECT 'top_producers', NULL, NULL, producer_id, NULL, sum(amount)::DOUBLE
    FROM paid_sale WHERE year(release_date) = 2021
    GROUP BY producer_id ORDER BY sum(amount) DESC NULLS LAST, producer_id NULLS LAST LIMIT 50
)
UNION ALL
SELECT 'top_products', NULL, NULL, producer_id, product_id, sum(amount)::DOUBLE
FROM paid_sale GROUP BY producer_id, product_id
QUALIFY row_number() OVER (PARTITION BY producer_id ORDER BY sum(amount) DESC NULLS LAST, product_id NULLS LAST) <= 2
