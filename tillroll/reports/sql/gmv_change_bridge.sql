WITH sides AS (
    SELECT snapshot_date, older.subsidiary AS was, newer.subsidiary AS now,
           coalesce(round(older.amount, 2), 0) AS old_amount, coalesce(round(newer.amount, 2), 0) AS new_amount,
           unnest(list_distinct([older.subsidiary, newer.subsidiary])) AS subsidiary
    FROM run_pair
)
SELECT snapshot_date, subsidiary,
       sum(if(was = subsidiary, old_amount, 0))::DOUBLE AS opening,
       sum(if(was IS NULL, new_amount, 0))::DOUBLE AS added,
       sum(if(now IS NULL, old_amount, 0))::DOUBLE AS removed,
       sum(if(was <> subsidiary, new_amount, 0))::DOUBLE AS moved_in,
       sum(if(now <> subsidiary, old_amount, 0))::DOUBLE AS moved_out,
       sum(if(was = now, new_amount - old_amount, 0))::DOUBLE AS repriced,
       sum(if(now = subsidiary, new_amount, 0))::DOUBLE AS closing
FROM sides
GROUP BY ALL
