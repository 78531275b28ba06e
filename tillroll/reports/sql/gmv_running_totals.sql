WITH daily AS (SELECT order_date, subsidiary, coalesce(sum(amount), 0) AS gmv FROM newest_row GROUP BY ALL)
SELECT d.order_date, subsidiary, round(d.gmv, 2)::DOUBLE AS gmv,
       round(sum(e.gmv) FILTER (e.order_date >= date_trunc('month', d.order_date)), 2)::DOUBLE AS month_to_date,
       round(sum(e.gmv) FILTER (e.order_date >= d.order_date - 6), 2)::DOUBLE AS trailing_7_days,
       round(sum(e.gmv) FILTER (e.order_date = d.order_date - 364), 2)::DOUBLE AS year_ago_gmv
FROM daily d JOIN daily e USING (subsidiary)
WHERE e.order_date <= d.order_date
GROUP BY d.order_date, subsidiary, d.gmv
