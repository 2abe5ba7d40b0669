-- Inside-sales scorecard over the window.
SELECT  count(DISTINCT contact_id) AS customers,
       count(*) FILTER (WHERE review IN ('Contacted, Tour Booked', 'Contacted, Closed Won')) AS converters,
       CASE WHEN count(DISTINCT contact_id) > 0 THEN
            CAST(count(*) FILTER (WHERE review IN ('Contacted, Tour Booked', 'Contacted, Closed Won')) AS DOUBLE) / count(DISTINCT contact_id) END AS conversion,
       round_even(avg(time_to_first_engagement), 1) AS time_to_contact,
       CAST(coalesce(sum(num_tasks), 0) - coalesce(sum(completed_tasks), 0) AS BIGINT) AS open_tasks
FROM sales_summary WHERE first_task_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' AND product IS NOT NULL AND city IS NOT NULL 
