-- Reporting calendar of every date the funnel uses.
WITH d AS (
    SELECT campaign_date AS date FROM spend UNION SELECT visit_date FROM web_visits
    UNION SELECT create_date FROM contacts UNION SELECT create_date FROM deals
    UNION SELECT contact_create_date FROM deals UNION SELECT close_date FROM deals
)
SELECT date,
       CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(date_trunc('quarter', date) AS DATE) AS quarter_start,
       CAST(isodow(date) AS INTEGER) AS day_of_week,
       CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(date - CAST(date_trunc('quarter', date) AS DATE) + 1 AS INTEGER) AS day_of_quarter
FROM d WHERE date IS NOT NULL
