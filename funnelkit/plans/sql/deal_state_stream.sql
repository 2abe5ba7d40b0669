-- Current stage, close date and amounts of every deal, with its version count.
WITH r AS (
    SELECT deal_id, modified_at, pipeline_stage, close_date, monthly_amount, lease_term,
           row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn,
           count(DISTINCT modified_at) OVER (PARTITION BY deal_id) AS versions
    FROM deals
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
