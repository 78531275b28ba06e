WITH shares AS (
    SELECT snapshot_date, subsidiary, count(*) AS purchase_count, round(sum(amount), 2)::DOUBLE AS gmv,
           count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share
    FROM history_row
    GROUP BY snapshot_date, subsidiary
)
SELECT s.*, CASE WHEN r.previous_date IS NOT NULL THEN coalesce(p.share, 0) END AS previous_share
FROM shares s
JOIN history_run r ON r.snapshot_date = s.snapshot_date
LEFT JOIN shares p ON p.snapshot_date = r.previous_date AND p.subsidiary = s.subsidiary
