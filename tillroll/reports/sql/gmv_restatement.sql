WITH closed AS (
    SELECT order_date, subsidiary, round(sum(amount), 2) AS gmv, count(*) AS purchases
    FROM (SELECT * FROM history_row WHERE snapshot_date <= DATE '2023-01-31'
          QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY purchase_id))
    GROUP BY ALL
), present AS (
    SELECT order_date, subsidiary, round(sum(amount), 2) AS gmv, count(*) AS purchases FROM newest_row GROUP BY ALL
)
SELECT order_date, subsidiary, coalesce(c.gmv, 0)::DOUBLE AS closed_gmv, coalesce(p.gmv, 0)::DOUBLE AS current_gmv,
       (coalesce(p.gmv, 0) - coalesce(c.gmv, 0))::DOUBLE AS difference,
       coalesce(c.purchases, 0) AS closed_count, coalesce(p.purchases, 0) AS current_count,
       difference <> 0 OR closed_count <> current_count AS restated
FROM closed c FULL JOIN present p USING (order_date, subsidiary)
WHERE order_date <= DATE '2023-01-31'
