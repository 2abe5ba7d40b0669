-- Stage totals per paid flag over the window.
SELECT is_paid, measure AS stage, CAST(sum(value) AS DOUBLE) AS total
FROM fact WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' AND measure IN ('web_traffic', 'leads', 'opptys', 'tour_scheduled', 'won')
GROUP BY is_paid, measure
