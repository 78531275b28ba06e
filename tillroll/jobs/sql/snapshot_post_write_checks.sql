WITH previous AS (
    SELECT max(snapshot_date) AS day FROM gmv_purchase_snapshot WHERE snapshot_date < DATE '2023-02-14'
), sums AS (
    SELECT subsidiary, count(*) FILTER (is_new) AS purchase_count, count(*) FILTER (NOT is_new) AS previous_count,
           coalesce(round(sum(amount) FILTER (is_new), 2), 0) AS worth,
           coalesce(round(sum(amount) FILTER (NOT is_new), 2), 0) AS previous_worth
    FROM (
        SELECT true AS is_new, subsidiary, purchase_value::DECIMAL(18, 6) AS amount
        FROM rebuilt_snapshot WHERE snapshot_date = DATE '2023-02-14'
        UNION ALL SELECT false, subsidiary, amount FROM history_row WHERE snapshot_date = (SELECT day FROM previous)
    )
    GROUP BY ROLLUP (subsidiary)
)
SELECT subsidiary, (SELECT day FROM previous) AS previous_date, purchase_count, previous_count,
       worth::DOUBLE AS gmv, previous_worth::DOUBLE AS previous_gmv,
       10 * (previous_count - purchase_count) > previous_count AS volume_drop,
       10 * abs(worth - previous_worth) > abs(previous_worth) AS gmv_swing
FROM sums
