SELECT source_table, date_trunc('hour', transaction_datetime) AS window_start, count(*) AS rows_received,
       count(*) FILTER (NOT is_valid) AS rows_rejected, 100 * rows_rejected / rows_received AS invalid_percent
FROM any_event
GROUP BY source_table, window_start
