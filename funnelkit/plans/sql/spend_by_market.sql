-- Exact spend per raw market text, the city it is placed in, and whether it is placed at all.
SELECT market,
       CASE WHEN contains(lower(market), 'dallas') THEN 'Dallas'
            WHEN contains(lower(market), 'irvine') THEN 'Irvine'
            WHEN contains(lower(market), 'london') THEN 'London'
            ELSE 'Not Specified' END AS city,
       NOT (coalesce(contains(lower(market), 'dallas'), false) OR coalesce(contains(lower(market), 'irvine'), false)
            OR coalesce(contains(lower(market), 'london'), false)) AS unplaced,
       CAST(sum(CASE WHEN team IS NULL AND share IS NULL AND meet IS NULL THEN NULL
                     ELSE coalesce(team, 0) + coalesce(share, 0) + coalesce(meet, 0) END) AS DECIMAL(38,2)) AS spend,
       count(*) AS spend_rows, min(campaign_date) AS first_day, max(campaign_date) AS last_day
FROM spend GROUP BY market
