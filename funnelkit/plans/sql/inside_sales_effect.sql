-- Marketing contacts flagged by existence of an assignment and of a won deal.
WITH current AS (
    SELECT * FROM deals QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) = 1
),
flagged AS (
    SELECT CAST(date_trunc('month', create_date) AS DATE) AS month,
           contact_id IN (SELECT contact_id FROM sales_summary) AS assigned,
           contact_id IN (SELECT contact_id FROM current WHERE pipeline_stage = 'Closed Won' AND contact_id IS NOT NULL) AS won
    FROM contacts WHERE acquisition_channel = 'Marketing'
),
counts AS (
    SELECT month, count(*) FILTER (assigned) AS assigned_contacts, count(*) FILTER (assigned AND won) AS assigned_won,
           count(*) FILTER (NOT assigned) AS other_contacts, count(*) FILTER (NOT assigned AND won) AS other_won
    FROM flagged GROUP BY month
)
SELECT *, assigned_won / nullif(assigned_contacts, 0) AS assigned_win_rate, other_won / nullif(other_contacts, 0) AS other_win_rate,
       assigned_won / nullif(assigned_contacts, 0) - other_won / nullif(other_contacts, 0) AS difference
FROM counts
