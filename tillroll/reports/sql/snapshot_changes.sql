SELECT snapshot_date, purchase_id, previous_date,
       CASE WHEN older.purchase_id IS NULL THEN 'added' WHEN newer.purchase_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           CASE WHEN older.order_date <> newer.order_date THEN 'order_date' END,
           CASE WHEN older.release_date <> newer.release_date THEN 'release_date' END,
           CASE WHEN older.purchase_value IS DISTINCT FROM newer.purchase_value THEN 'purchase_value' END,
           CASE WHEN older.subsidiary <> newer.subsidiary THEN 'subsidiary' END) END AS changed_columns,
       older.purchase_value AS old_value, newer.purchase_value AS new_value
FROM run_pair
WHERE changed_columns IS DISTINCT FROM ''
