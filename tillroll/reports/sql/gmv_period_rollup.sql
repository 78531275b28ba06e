WITH by_period AS (
    SELECT 'day' AS grain, order_date AS period_start, subsidiary, amount FROM newest_row
    UNION ALL SELECT 'month', date_trunc('month', order_date)::DATE, subsidiary, amount FROM newest_row
    UNION ALL SELECT 'year', date_trunc('year', order_date)::DATE, subsidiary, amount FROM newest_row
    UNION ALL SELECT 'all', NULL, subsidiary, amount FROM newest_row
)
SELECT grain, period_start, subsidiary, round(sum(amount), 2)::DOUBLE AS gmv, count(*) AS purchase_count,
       avg(amount) AS average_value
FROM by_period
GROUP BY grain, period_start, ROLLUP (subsidiary)
