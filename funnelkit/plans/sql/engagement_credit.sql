-- Won marketing deals and their value, shared equally among the contact's engagements before the close.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn FROM deals) WHERE rn = 1
), won AS (
    SELECT deal_id, contact_id, close_date,
           CASE WHEN monthly_amount IS NOT NULL AND lease_term IS NOT NULL THEN monthly_amount * lease_term
                WHEN monthly_amount IS NOT NULL AND contains(lower(product), 'team') THEN monthly_amount * 12
                WHEN monthly_amount IS NOT NULL AND contains(lower(product), 'share') THEN monthly_amount * 3
                ELSE 0 END AS contract_value
    FROM cur WHERE pipeline_stage = 'Closed Won' AND acquisition_channel = 'Marketing'
), pairs AS (
    SELECT DISTINCT w.deal_id, e.engagement_id, e.engagement_type
    FROM won w JOIN engagement_contacts l ON l.contact_id = w.contact_id JOIN engagements e ON e.engagement_id = l.engagement_id
    WHERE w.close_date IS NULL OR CAST(e.created_at AT TIME ZONE 'UTC' AS DATE) <= w.close_date
), shares AS (
    SELECT w.*, p.engagement_id, p.engagement_type, count(*) OVER (PARTITION BY w.deal_id) AS n
    FROM won w LEFT JOIN pairs p ON p.deal_id = w.deal_id
)
SELECT CAST(date_trunc('month', close_date) AS DATE) AS close_month, engagement_type, count(DISTINCT deal_id) AS deals,
       count(engagement_id) AS touches, sum(1.0::DOUBLE / n) AS won, sum(contract_value::DOUBLE / n) AS revenue
FROM shares GROUP BY ALL
