SELECT producer_id, count(*) AS purchase_count, count(release_date) AS paid_count,
       count(release_date) FILTER (purchase_status = 'REEMBOLSADA') AS refunded_count,
       count(release_date) FILTER (purchase_status = 'CANCELADA') AS cancelled_count,
       paid_count / purchase_count AS paid_rate,
       (refunded_count + cancelled_count) / nullif(paid_count, 0) AS reversal_rate,
       avg(release_date - order_date) AS mean_days_to_release
FROM purchase_state
GROUP BY producer_id
