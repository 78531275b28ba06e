SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS purchase_count,
       count(*) FILTER (purchase_status = 'APROVADA') AS approved_count,
       count(*) FILTER (release_date IS NULL) AS excluded_unpaid,
       count(release_date) FILTER (purchase_status <> 'APROVADA') AS excluded_status,
       count(release_date) FILTER (purchase_status = 'APROVADA' AND subsidiary IS NULL) AS excluded_no_subsidiary,
       count(*) FILTER (in_gmv) AS gmv_count,
       count(*) FILTER (in_gmv AND amount IS NULL) AS gmv_without_value,
       coalesce(sum(amount) FILTER (in_gmv), 0)::DOUBLE AS gmv
FROM linked_purchase
GROUP BY ALL
