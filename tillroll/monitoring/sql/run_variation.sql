WITH totals AS (
    SELECT snapshot_date, count(*) AS purchases, coalesce(round(sum(amount), 2), 0) AS worth FROM history_row GROUP BY ALL
)
SELECT r.snapshot_date, t.purchases AS purchase_count, t.worth::DOUBLE AS gmv, r.previous_date,
       r.snapshot_date - r.previous_date - 1 AS missed_days,
       (t.purchases - p.purchases) / p.purchases AS count_change,
       (t.worth - p.worth) / nullif(p.worth, 0) AS gmv_change,
       coalesce(count_change < -0.1, false) AS volume_drop, coalesce(abs(gmv_change) > 0.1, false) AS gmv_alert
FROM history_run r
JOIN totals t ON t.snapshot_date = r.snapshot_date
LEFT JOIN totals p ON p.snapshot_date = r.previous_date
