SELECT f.*, CASE WHEN h.purchase_id IS NULL THEN 'new' ELSE 'changed' END AS change_type
FROM fresh_snapshot f
LEFT JOIN (
    SELECT * FROM history_row WHERE snapshot_date < DATE '2023-02-14'
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY purchase_id)
) h ON h.purchase_id = f.purchase_id
WHERE (f.order_date, f.release_date, f.purchase_value::DECIMAL(18, 2), f.subsidiary)
    IS DISTINCT FROM (h.order_date, h.release_date, round(h.amount, 2), h.subsidiary)
