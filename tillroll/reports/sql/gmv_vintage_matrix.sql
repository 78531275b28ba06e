SELECT reference_date, date_trunc('month', order_date)::DATE AS order_month, subsidiary,
       round(sum(amount), 2)::DOUBLE AS gmv, count(*) AS purchase_count
FROM (
    SELECT day::DATE AS reference_date, h.*
    FROM generate_series(DATE '2023-01-25', DATE '2023-02-10', INTERVAL 1 DAY) days(day)
    JOIN history_row h ON snapshot_date <= day
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY day, purchase_id)
)
GROUP BY ALL
