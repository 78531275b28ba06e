SELECT * FROM rebuilt_snapshot WHERE snapshot_date = DATE '2022-12-31'
