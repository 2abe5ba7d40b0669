-- The long funnel fact in plain SQL: the seven measure row sets, unioned.
WITH
products(product, split) AS (VALUES ('Team', 0.4), ('Share', 0.4), ('Meet', 0.2)),
regions AS (
    SELECT DISTINCT city, country, region FROM geo
    WHERE city IS NOT NULL AND country IS NOT NULL AND region IS NOT NULL
),
cur_deals AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn FROM deals
    ) WHERE rn = 1
),
spend_rows AS (
    SELECT s.campaign_date AS event_date, s.campaign_date AS cohort_date, 1 AS is_paid,
           'Not Specified' AS unit,
           CASE WHEN contains(lower(s.market), 'dallas') THEN 'Dallas'
                WHEN contains(lower(s.market), 'irvine') THEN 'Irvine'
                WHEN contains(lower(s.market), 'london') THEN 'London'
                ELSE 'Not Specified' END AS city,
           coalesce(s.product, 'Not Specified') AS product_stated,
           s.team, s.share, s.meet
    FROM spend s
),
spend_f AS (
    SELECT r.event_date, r.cohort_date, r.is_paid, r.unit, r.city,
           coalesce(g.region, 'Not Specified') AS region, r.product_stated, p.product,
           'marketing_spend' AS measure,
           CAST(CASE p.product WHEN 'Team' THEN r.team WHEN 'Share' THEN r.share ELSE r.meet END AS DECIMAL(24,6)) AS value
    FROM spend_rows r LEFT JOIN regions g ON g.city = r.city CROSS JOIN products p
),
cohorts AS (
    SELECT visitor_id, min(visit_date) AS cohort_date FROM web_visits GROUP BY visitor_id
),
traffic_groups AS (
    SELECT v.visit_date, v.unit, v.city, g.region, v.product, v.is_paid, c.cohort_date,
           count(DISTINCT v.visitor_id) + max(CASE WHEN v.visitor_id IS NULL THEN 1 ELSE 0 END) AS visits
    FROM web_visits v
    JOIN regions g ON g.city = v.city
    JOIN cohorts c ON c.visitor_id IS NOT DISTINCT FROM v.visitor_id
    GROUP BY ALL
),
traffic_f AS (
    SELECT t.visit_date AS event_date, t.cohort_date, t.is_paid,
           coalesce(t.unit, 'Not Specified') AS unit, t.city, t.region,
           coalesce(t.product, 'Not Specified') AS product_stated, p.product,
           'web_traffic' AS measure,
           CAST(t.visits AS DECIMAL(24,6)) * CAST(
               CASE WHEN coalesce(t.product, 'Not Specified') = p.product THEN 1
                    WHEN coalesce(t.product, 'Not Specified') IN ('Team', 'Share', 'Meet') THEN 0
                    WHEN coalesce(t.product, 'Not Specified') = 'Not Specified' THEN p.split
                    ELSE NULL END AS DECIMAL(5,4)) AS value
    FROM traffic_groups t CROSS JOIN products p
),
lead_rows AS (
    SELECT c.create_date AS event_date, c.create_date AS cohort_date,
           CASE WHEN c.digital_channel = 'Paid' THEN 1 WHEN c.digital_channel IS NOT NULL THEN 0 END AS is_paid,
           g.unit, g.city, g.region, replace(c.product, 'Acme ', '') AS label
    FROM contacts c LEFT JOIN geo g ON g.location_id = c.location_id
    WHERE c.acquisition_channel = 'Marketing'
),
deal_rows AS (
    SELECT d.*, replace(d.product, 'Acme ', '') AS label,
           CASE WHEN d.digital_channel = 'Paid' THEN 1 WHEN d.digital_channel IS NOT NULL THEN 0 END AS paid
    FROM cur_deals d WHERE d.acquisition_channel = 'Marketing'
),
opp_rows AS (
    SELECT create_date AS event_date, contact_create_date AS cohort_date, paid AS is_paid,
           unit, city, region, label, 'opptys' AS measure FROM deal_rows
),
won_rows AS (
    SELECT close_date AS event_date, contact_create_date AS cohort_date, paid AS is_paid,
           unit, city, region, label, 'won' AS measure FROM deal_rows WHERE pipeline_stage = 'Closed Won'
),
tours AS (
    SELECT ec.contact_id, e.created_at, max(m.start_time) AS tour_time
    FROM meetings m
    JOIN engagement_contacts ec ON ec.engagement_id = m.engagement_id
    JOIN contacts c0 ON c0.contact_id = ec.contact_id
    JOIN engagements e ON e.engagement_id = m.engagement_id
    WHERE contains(lower(m.title), 'excited for your tour')
    GROUP BY ec.contact_id, e.created_at
),
tour_events AS (
    SELECT contact_id, 'tour_scheduled' AS measure, tour_time AS at FROM tours
    UNION ALL
    SELECT contact_id, 'tour_created' AS measure, created_at AS at FROM tours
),
tour_rows AS (
    SELECT CAST(timezone('UTC', t.at) AS DATE) AS event_date, c.create_date AS cohort_date,
           CASE WHEN c.digital_channel = 'Paid' THEN 1 WHEN c.digital_channel IS NOT NULL THEN 0 END AS is_paid,
           g.unit, g.city, g.region, replace(c.product, 'Acme ', '') AS label, t.measure
    FROM tour_events t
    JOIN contacts c ON c.contact_id = t.contact_id
    LEFT JOIN geo g ON g.location_id = c.location_id
    WHERE c.acquisition_channel = 'Marketing'
),
credit_rows AS (
    SELECT event_date, cohort_date, is_paid, unit, city, region, label, 'leads' AS measure FROM lead_rows
    UNION ALL SELECT * FROM opp_rows
    UNION ALL SELECT * FROM won_rows
    UNION ALL SELECT * FROM tour_rows
),
credit_f AS (
    SELECT r.event_date, r.cohort_date, r.is_paid,
           coalesce(r.unit, 'Not Specified') AS unit, coalesce(r.city, 'Not Specified') AS city,
           coalesce(r.region, 'Not Specified') AS region,
           coalesce(r.label, 'Not Specified') AS product_stated, p.product, r.measure,
           CAST(CASE WHEN r.label = p.product THEN 1
                     WHEN r.label IN ('Team', 'Share', 'Meet') THEN 0
                     ELSE p.split END AS DECIMAL(24,6)) AS value
    FROM credit_rows r CROSS JOIN products p
),
revenue_rows AS (
    SELECT close_date AS event_date, contact_create_date AS cohort_date, paid AS is_paid,
           unit, city, region, label,
           CASE WHEN monthly_amount IS NOT NULL AND lease_term IS NOT NULL THEN monthly_amount * lease_term
                WHEN monthly_amount IS NOT NULL AND lease_term IS NULL AND contains(lower(product), 'team') THEN monthly_amount * 12
                WHEN monthly_amount IS NOT NULL AND lease_term IS NULL AND contains(lower(product), 'share') THEN monthly_amount * 3
                ELSE 0 END AS contract_value
    FROM deal_rows WHERE pipeline_stage = 'Closed Won'
),
revenue_f AS (
    SELECT r.event_date, r.cohort_date, r.is_paid,
           coalesce(r.unit, 'Not Specified') AS unit, coalesce(r.city, 'Not Specified') AS city,
           coalesce(r.region, 'Not Specified') AS region,
           coalesce(r.label, 'Not Specified') AS product_stated, p.product, 'deal_revenue' AS measure,
           CAST(r.contract_value * CAST(
               CASE WHEN contains(lower(r.label), 'team') THEN (p.product = 'Team')::INT
                    WHEN contains(lower(r.label), 'meet') THEN (p.product = 'Meet')::INT
                    WHEN contains(lower(r.label), 'share') THEN (p.product = 'Share')::INT
                    WHEN r.label = 'Not Specified' THEN p.split
                    ELSE NULL END AS DECIMAL(5,4)) AS DECIMAL(24,6)) AS value
    FROM revenue_rows r CROSS JOIN products p
),
rows AS (
    SELECT * FROM spend_f
    UNION ALL SELECT * FROM traffic_f
    UNION ALL SELECT * FROM credit_f
    UNION ALL SELECT * FROM revenue_f
)
SELECT event_date,
       CAST(date_trunc('week', event_date) AS DATE) AS event_week,
       CAST(date_trunc('month', event_date) AS DATE) AS event_month,
       CAST(date_trunc('quarter', event_date) AS DATE) AS event_quarter,
       CAST(isodow(event_date) AS INTEGER) AS day_of_week,
       CAST(day(event_date) AS INTEGER) AS day_of_month,
       CAST(event_date - CAST(date_trunc('quarter', event_date) AS DATE) + 1 AS INTEGER) AS day_of_quarter,
       cohort_date,
       CAST(date_trunc('week', cohort_date) AS DATE) AS cohort_week,
       CAST(date_trunc('month', cohort_date) AS DATE) AS cohort_month,
       CAST(date_trunc('quarter', cohort_date) AS DATE) AS cohort_quarter,
       CAST(is_paid AS INTEGER) AS is_paid, unit, city, region, product_stated, product, measure,
       CAST(value AS DECIMAL(24,6)) AS value
FROM rows
