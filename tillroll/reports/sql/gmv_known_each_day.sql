SELECT day AS known_date, subsidiary, coalesce(sum(amount), 0)::DOUBLE AS gmv, count(*) AS purchase_count
FROM event_day JOIN linked_span ON since <= day AND day < until
WHERE in_gmv
GROUP BY ALL
