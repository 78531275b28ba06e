WITH before_refresh AS (
    SELECT order_date, subsidiary, coalesce(sum(purchase_value::DECIMAL(18, 2)), 0)::DOUBLE AS old_gmv,
           count(*) AS old_count
    FROM rebuilt_snapshot WHERE snapshot_date = DATE '2023-02-12' GROUP BY ALL
), after_refresh AS (
    SELECT order_date, subsidiary, coalesce(sum(amount), 0)::DOUBLE AS new_gmv, count(*) AS new_count
    FROM linked_purchase WHERE in_gmv GROUP BY ALL
)
SELECT order_date, subsidiary, old_gmv, new_gmv, old_count, new_count,
       CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete'
            WHEN old_gmv = new_gmv AND old_count = new_count THEN 'keep' ELSE 'update' END AS action
FROM before_refresh FULL JOIN after_refresh USING (order_date, subsidiary)
