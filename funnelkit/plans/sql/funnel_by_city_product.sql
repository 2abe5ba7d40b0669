-- Stage totals per city and credited product over the window.
SELECT city, product,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'web_traffic'), 0) AS DOUBLE) AS web_traffic,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'leads'), 0) AS DOUBLE) AS leads,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'opptys'), 0) AS DOUBLE) AS opptys,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'tour_scheduled'), 0) AS DOUBLE) AS tour_scheduled,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'won'), 0) AS DOUBLE) AS won,
       CASE WHEN coalesce(sum(value) FILTER (WHERE measure = 'leads'), 0) <> 0 THEN
            CAST(coalesce(sum(value) FILTER (WHERE measure = 'won'), 0) AS DOUBLE) / CAST(sum(value) FILTER (WHERE measure = 'leads') AS DOUBLE) END AS lead_to_won
FROM fact WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' AND measure IN ('web_traffic', 'leads', 'opptys', 'tour_scheduled', 'won')
GROUP BY city, product
