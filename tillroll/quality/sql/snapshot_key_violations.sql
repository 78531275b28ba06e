WITH listings AS (
    SELECT snapshot_date, purchase_id, count(*) AS copies, count(DISTINCT s) AS variants,
           sum(purchase_value::DECIMAL(18, 2)) - max(purchase_value::DECIMAL(18, 2)) AS surplus
    FROM gmv_purchase_snapshot s
    GROUP BY snapshot_date, purchase_id
)
SELECT snapshot_date, sum(copies)::BIGINT AS row_count, count(*) AS purchase_count,
       count(*) FILTER (copies > 1) AS repeated_purchases, count(*) FILTER (variants > 1) AS conflicting_purchases,
       coalesce(sum(surplus), 0)::DOUBLE AS surplus_value, max(copies) = 1 AS key_holds
FROM listings
GROUP BY ALL
