-- City targeted by each distinct spend market, with its number of spend rows.
SELECT market,
       CASE WHEN contains(lower(market), 'dallas') THEN 'Dallas'
            WHEN contains(lower(market), 'irvine') THEN 'Irvine'
            WHEN contains(lower(market), 'london') THEN 'London'
            ELSE 'Not Specified' END AS city,
       count(*) AS spend_rows
FROM spend GROUP BY market
