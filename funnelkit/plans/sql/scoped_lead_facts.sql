-- Lead rows of marketing contacts at Dallas, Irvine or London sites with a known product, outreach excluded.
WITH products(product, split) AS (VALUES ('Team', 0.4), ('Share', 0.4), ('Meet', 0.2)),
l AS (
    SELECT c.create_date AS d,
           CASE WHEN c.digital_channel = 'Paid' THEN 1 WHEN c.digital_channel IS NOT NULL THEN 0 END AS is_paid,
           g.unit, g.city, g.region, replace(c.product, 'Acme ', '') AS label
    FROM contacts c JOIN geo g ON g.location_id = c.location_id
    WHERE c.acquisition_channel = 'Marketing' AND g.city IN ('Dallas', 'Irvine', 'London')
      AND c.product IN ('Acme Meet', 'Acme Share', 'Acme Team', 'Not Specified')
      AND NOT coalesce(contains(lower(c.acquisition_source), 'outreach'), false)
)
SELECT d AS event_date, CAST(date_trunc('week', d) AS DATE) AS event_week, CAST(date_trunc('month', d) AS DATE) AS event_month,
       CAST(date_trunc('quarter', d) AS DATE) AS event_quarter, CAST(isodow(d) AS INTEGER) AS day_of_week,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(d - CAST(date_trunc('quarter', d) AS DATE) + 1 AS INTEGER) AS day_of_quarter,
       d AS cohort_date, CAST(date_trunc('week', d) AS DATE) AS cohort_week, CAST(date_trunc('month', d) AS DATE) AS cohort_month,
       CAST(date_trunc('quarter', d) AS DATE) AS cohort_quarter, CAST(is_paid AS INTEGER) AS is_paid,
       coalesce(unit, 'Not Specified') AS unit, coalesce(city, 'Not Specified') AS city, coalesce(region, 'Not Specified') AS region,
       coalesce(label, 'Not Specified') AS product_stated, p.product, 'leads' AS measure,
       CAST(CASE WHEN label = p.product THEN 1 WHEN label IN ('Team', 'Share', 'Meet') THEN 0 ELSE p.split END AS DECIMAL(24,6)) AS value
FROM l CROSS JOIN products p
