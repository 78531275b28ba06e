WITH raw AS (
    SELECT producer_id, count(*) AS raw_pairs, sum(purchase_value::DOUBLE::DECIMAL(18, 2)) AS revenue
    FROM purchase JOIN product_item USING (prod_item_id, prod_item_partition)
    WHERE release_date IS NOT NULL
    GROUP BY ALL
), settled AS (
    SELECT producer_id, sum(amount) AS revenue FROM paid_sale GROUP BY ALL
)
SELECT r.producer_id, raw_pairs, r.revenue::DOUBLE AS raw_revenue, s.revenue::DOUBLE AS state_revenue,
       (coalesce(r.revenue, 0) - coalesce(s.revenue, 0))::DOUBLE AS inflation
FROM raw r LEFT JOIN settled s ON s.producer_id IS NOT DISTINCT FROM r.producer_id
