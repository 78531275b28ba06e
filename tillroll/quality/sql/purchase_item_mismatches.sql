WITH pairs AS (
    SELECT purchase_id, prod_item_id,
           coalesce(p.prod_item_partition <> i.prod_item_partition, true) AS partition_mismatch,
           purchase_total_value::DOUBLE::DECIMAL(18, 2) AS stated, amount * item_quantity AS expected
    FROM purchase_state p JOIN item_state i USING (prod_item_id)
)
SELECT purchase_id, prod_item_id, partition_mismatch, coalesce(stated <> expected, false) AS total_mismatch,
       stated::DOUBLE AS stated_total, expected::DOUBLE AS expected_total
FROM pairs
WHERE partition_mismatch OR total_mismatch
