WITH counted AS (
    SELECT source_table, transaction_datetime::DATE AS day,
           count(*) AS received, count(*) FILTER (NOT is_valid) AS rejected
    FROM any_event GROUP BY ALL
), calendar AS (
    SELECT source_table, min(day) AS first_day,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today
    FROM counted GROUP BY source_table
)
SELECT source_table, today AS event_day,
       coalesce(sum(received) FILTER (day = today), 0)::BIGINT AS rows_received,
       coalesce(sum(rejected) FILTER (day = today), 0)::BIGINT AS rows_rejected,
       CASE WHEN today >= first_day + 7
            THEN sum(if(today - day BETWEEN 1 AND 7, received, 0)) / 7 END AS usual_received,
       CASE WHEN today >= first_day + 7
            THEN sum(if(today - day BETWEEN 1 AND 7, rejected, 0)) / 7 END AS usual_rejected,
       coalesce(rows_received < usual_received / 2, false) AS volume_drop,
       coalesce(rows_rejected >= 5 AND rows_rejected > 3 * usual_rejected, false) AS reject_spike
FROM calendar JOIN counted USING (source_table)
GROUP BY source_table, today, first_day
