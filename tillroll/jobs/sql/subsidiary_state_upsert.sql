SELECT purchase_id, e.purchase_partition, e.subsidiary, e.transaction_datetime, s.subsidiary AS previous_subsidiary,
       CASE WHEN s.seq IS NULL THEN 'inserted' WHEN e.transaction_datetime > s.transaction_datetime THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM extra_state e
LEFT JOIN (
    SELECT * FROM extra_seq WHERE transaction_datetime < TIMESTAMP '2023-02-01'
    QUALIFY seq = max(seq) OVER (PARTITION BY purchase_id)
) s USING (purchase_id)
