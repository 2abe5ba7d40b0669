-- Days with under half of the rows expected from the same weekday of the eight weeks before.
WITH dated AS (
    SELECT 'spend' AS table_name, campaign_date AS day FROM spend
    UNION ALL
    SELECT 'web_visits' AS table_name, visit_date AS day FROM web_visits
    UNION ALL
    SELECT 'contacts' AS table_name, create_date AS day FROM contacts
    UNION ALL
    SELECT 'deals' AS table_name, CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day FROM deals
    UNION ALL
    SELECT 'engagements' AS table_name, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM engagements
    UNION ALL
    SELECT 'sales_summary' AS table_name, first_task_date AS day FROM sales_summary
    UNION ALL
    SELECT 'sales_detail' AS table_name, engagement_date AS day FROM sales_detail
    UNION ALL
    SELECT 'sessions' AS table_name, CAST(visit_start_time AT TIME ZONE 'UTC' AS DATE) AS day FROM sessions
), counts AS (
    SELECT table_name, day, count(*) AS n FROM dated WHERE day <= DATE '2024-12-29' GROUP BY ALL
), days AS (
    SELECT table_name, first, unnest(generate_series(first::TIMESTAMP, TIMESTAMP '2024-12-29', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT table_name, min(day) AS first FROM counts GROUP BY ALL)
), filled AS (
    SELECT d.table_name, d.first, d.day, coalesce(c.n, 0) AS n FROM days d LEFT JOIN counts c USING (table_name, day)
), judged AS (
    SELECT a.table_name, a.day, a.n AS rows, median(b.n) AS expected
    FROM filled a JOIN filled b ON a.table_name = b.table_name AND a.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    WHERE a.day - a.first >= 56 GROUP BY ALL
)
SELECT * FROM judged WHERE rows < expected / 2
