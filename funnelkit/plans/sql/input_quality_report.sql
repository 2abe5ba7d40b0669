-- Rows breaking each data-quality rule beside the table's row count.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn FROM deals) WHERE rn = 1
)
SELECT 'web_visits' AS table_name, 'null_visitor' AS rule, count(*) FILTER (WHERE visitor_id IS NULL) AS bad_rows, count(*) AS total_rows FROM web_visits
UNION ALL
SELECT 'web_visits', 'unmatched_city',
       count(*) FILTER (WHERE city IS NULL OR city NOT IN (SELECT city FROM geo WHERE city IS NOT NULL)), count(*) FROM web_visits
UNION ALL
SELECT 'web_visits', 'late_row',
       count(*) FILTER (WHERE loaded_at >= CAST(visit_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC'), count(*) FROM web_visits
UNION ALL
SELECT 'web_visits', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_visits)), count(*) FROM web_visits
UNION ALL
SELECT 'contacts', 'unknown_location',
       count(*) FILTER (WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM geo)), count(*) FROM contacts
UNION ALL
SELECT 'deals', 'closed_without_date',
       count(*) FILTER (WHERE pipeline_stage IN ('Closed Won', 'Closed Lost') AND close_date IS NULL), count(*) FROM cur
UNION ALL
SELECT 'sales_summary', 'task_overcount', count(*) FILTER (WHERE completed_tasks > num_tasks), count(*) FROM sales_summary
UNION ALL
SELECT 'hits', 'orphan_hit', count(*) FILTER (WHERE visit_id NOT IN (SELECT visit_id FROM sessions)), count(*) FROM hits
