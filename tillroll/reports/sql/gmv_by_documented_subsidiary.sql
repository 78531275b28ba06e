SELECT order_date, meant AS subsidiary, round(sum(amount), 2)::DOUBLE AS gmv, count(*) AS purchase_count,
       count(*) FILTER (spelling <> meant) AS respelt_count
FROM (
    SELECT order_date, amount, subsidiary AS spelling,
           nullif(lower(regexp_extract(subsidiary, '(?i)^[ \xA0]*(nacional|internacional)[ \xA0]*$', 1)), '') AS meant
    FROM newest_row
)
GROUP BY ALL
