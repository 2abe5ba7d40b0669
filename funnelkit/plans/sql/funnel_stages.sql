-- Funnel stages over the standard event-date window, tours counted when scheduled.
WITH t AS (
    SELECT measure AS stage,
           CAST(list_position(['web_traffic', 'leads', 'opptys', 'tour_created', 'tour_scheduled', 'won'], measure) AS INTEGER) AS stage_order,
           CAST(sum(value) AS DOUBLE) AS total
    FROM fact
    WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' AND measure IN ('web_traffic', 'leads', 'opptys', 'tour_scheduled', 'won') 
    GROUP BY measure
)
SELECT stage, stage_order, total,
       CASE WHEN lag(total) OVER (ORDER BY stage_order) <> 0
            THEN total / lag(total) OVER (ORDER BY stage_order) END AS conversion,
       CASE WHEN total > 0 THEN CAST(trunc(ln(total)) AS BIGINT) END AS log_width
FROM t
