SELECT * FROM rebuilt_snapshot
WHERE snapshot_date BETWEEN DATE '2023-01-25' AND DATE '2023-02-14'
    AND snapshot_date NOT IN (SELECT snapshot_date FROM gmv_purchase_snapshot)
