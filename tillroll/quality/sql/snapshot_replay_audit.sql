SELECT purchase_id,
       CASE WHEN r.snapshot_date IS NULL THEN 'only_stored' WHEN s.snapshot_date IS NULL THEN 'only_rebuilt'
            ELSE 'differs' END AS finding,
       s.purchase_value AS stored_value, r.purchase_value AS rebuilt_value,
       s.subsidiary AS stored_subsidiary, r.subsidiary AS rebuilt_subsidiary
FROM (SELECT * FROM history_row WHERE snapshot_date = DATE '2023-01-31') s
FULL JOIN (SELECT * FROM rebuilt_snapshot WHERE snapshot_date = DATE '2023-01-31') r USING (purchase_id)
WHERE (s.order_date, s.release_date, round(s.amount, 2), s.subsidiary)
    IS DISTINCT FROM (r.order_date, r.release_date, r.purchase_value::DECIMAL(18, 2), r.subsidiary)
