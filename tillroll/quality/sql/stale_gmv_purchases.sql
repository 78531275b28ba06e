SELECT purchase_id,
       CASE WHEN p.purchase_status IS NULL THEN 'no_purchase' WHEN p.release_date IS NULL THEN 'unpaid'
            WHEN p.purchase_status <> 'APROVADA' THEN 'not_approved' ELSE 'no_subsidiary' END AS reason,
       p.purchase_status AS current_status, h.snapshot_date AS last_snapshot_date, h.order_date, h.subsidiary,
       h.purchase_value AS counted_value
FROM newest_row h LEFT JOIN linked_purchase p USING (purchase_id)
WHERE p.in_gmv IS NOT TRUE
