WITH lags AS (
    SELECT 'item' AS component,
           (SELECT min(transaction_datetime) FROM valid_item i WHERE i.prod_item_id = p.prod_item_id)::DATE
               - first_seen_at::DATE AS lag_days
    FROM linked_purchase p
    UNION ALL
    SELECT 'subsidiary',
           (SELECT min(transaction_datetime) FROM valid_extra e
            WHERE e.purchase_id = p.purchase_id AND e.subsidiary IS NOT NULL)::DATE - first_seen_at::DATE
    FROM linked_purchase p
)
SELECT component, lag_days, count(*) AS purchase_count,
       CASE WHEN lag_days IS NOT NULL THEN sum(count(*)) OVER (PARTITION BY component ORDER BY lag_days NULLS LAST)
           / (SELECT count(*) FROM purchase_state) END AS arrived_share
FROM lags
GROUP BY component, lag_days
