WITH sent AS (
    SELECT e.*, 'purchase' AS source_table, order_date IS NOT NULL AND purchase_status IS NOT NULL AS is_valid,
           EXISTS (FROM purchase_state s WHERE s.purchase_id = e.purchase_id AND s::VARCHAR = e::VARCHAR) AS in_force,
           dense_rank() OVER (ORDER BY buyer_id NULLS FIRST, prod_item_id NULLS FIRST, order_date NULLS FIRST,
               release_date NULLS FIRST, producer_id NULLS FIRST, purchase_partition NULLS FIRST,
               prod_item_partition NULLS FIRST, purchase_total_value NULLS FIRST, purchase_status NULLS FIRST,
               transaction_date) AS tie
    FROM purchase e
    UNION ALL BY NAME
    SELECT e.*, 'purchase_extra_info' AS source_table, true AS is_valid,
           EXISTS (FROM extra_state s WHERE s.purchase_id = e.purchase_id AND s::VARCHAR = e::VARCHAR) AS in_force,
           dense_rank() OVER (ORDER BY purchase_partition NULLS FIRST, subsidiary NULLS FIRST, transaction_date) AS tie
    FROM purchase_extra_info e
    UNION ALL BY NAME
    SELECT n.purchase_id, e.*, 'product_item' AS source_table, coalesce(purchase_value > 0, false) AS is_valid,
           EXISTS (FROM purchase_state p JOIN (SELECT * EXCLUDE (amount) FROM item_state) s USING (prod_item_id)
                   WHERE p.purchase_id = n.purchase_id AND s::VARCHAR = e::VARCHAR) AS in_force,
           dense_rank() OVER (ORDER BY e.prod_item_id, prod_item_partition NULLS FIRST, product_id NULLS FIRST,
               item_quantity NULLS FIRST, purchase_value NULLS FIRST, transaction_date) AS tie
    FROM product_item e
    JOIN (SELECT DISTINCT purchase_id, prod_item_id FROM purchase) n ON n.prod_item_id = e.prod_item_id
)
SELECT purchase_id,
       row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime, source_table, tie) AS step,
       source_table, transaction_datetime, copies,
       CASE WHEN NOT is_valid THEN 'rejected' WHEN in_force THEN 'in_force' ELSE 'superseded' END AS outcome,
       prod_item_id, order_date, release_date, purchase_status, purchase_value, subsidiary,
       (SELECT min(snapshot_date) FROM gmv_purchase_snapshot h
        WHERE h.purchase_id = t.purchase_id AND snapshot_date >= t.transaction_datetime::DATE) AS next_listed_on
FROM (SELECT *, count(*) AS copies FROM sent WHERE purchase_id IS NOT NULL GROUP BY ALL) t
