WITH paid AS (
    SELECT *, coalesce(amount, 0) AS worth, date_trunc('month', release_date)::DATE AS released,
           date_trunc('month', order_date)::DATE AS ordered
    FROM linked_purchase WHERE release_date IS NOT NULL
), months AS (
    SELECT released AS month_start FROM paid UNION SELECT ordered FROM paid
)
SELECT month_start,
       sum(if(released = month_start, worth, 0))::DOUBLE AS paid_value,
       sum(if(released = month_start AND purchase_status <> 'APROVADA', worth, 0))::DOUBLE AS not_approved,
       sum(if(released = month_start AND purchase_status = 'APROVADA'
              AND NOT in_gmv, worth, 0))::DOUBLE AS no_subsidiary,
       sum(if(in_gmv AND ordered <> month_start, worth, 0))::DOUBLE AS ordered_elsewhere,
       sum(if(in_gmv AND released <> month_start, worth, 0))::DOUBLE AS released_elsewhere,
       sum(if(in_gmv AND ordered = month_start, worth, 0))::DOUBLE AS gmv
FROM months JOIN paid ON month_start IN (released, ordered)
GROUP BY ALL
