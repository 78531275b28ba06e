WITH bought AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY buyer_id))::DATE AS cohort_month
    FROM linked_purchase WHERE in_gmv AND buyer_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT buyer_id) AS buyers FROM bought GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date) AS months_since,
       count(DISTINCT buyer_id) AS buyer_count, count(*) AS purchase_count, coalesce(sum(amount), 0)::DOUBLE AS gmv,
       count(DISTINCT buyer_id) / any_value(buyers) AS retention
FROM bought JOIN cohorts USING (cohort_month)
GROUP BY ALL
