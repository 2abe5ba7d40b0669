-- Rows, late rows and worst lag per UTC load day.
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= CAST(visit_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_rows,
       CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - visit_date) AS INTEGER) AS max_lag_days
FROM web_visits GROUP BY 1
