SELECT booked_month, order_month,
       coalesce(sum(direction * amount), 0)::DOUBLE AS gmv_change, sum(direction)::BIGINT AS count_change
FROM (
    SELECT date_trunc('month', day)::DATE AS booked_month, date_trunc('month', order_date)::DATE AS order_month, *
    FROM (
        SELECT since AS day, 1 AS direction, order_date, amount FROM linked_span WHERE in_gmv
        UNION ALL SELECT until, -1, order_date, amount FROM linked_span WHERE in_gmv AND until < DATE '9999-12-31'
    )
)
WHERE booked_month > order_month
GROUP BY booked_month, order_month
HAVING gmv_change <> 0 OR count_change <> 0
