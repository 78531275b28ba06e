SELECT order_date, subsidiary, sum(amount)::DOUBLE AS gmv, count(*) AS purchase_count
FROM linked_purchase
WHERE in_gmv
GROUP BY ALL
