-- Every month end with every deal's newest version by then.
WITH versions AS (SELECT DISTINCT * FROM deals),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(timezone('UTC', modified_at))),
                                       date_trunc('month', max(timezone('UTC', modified_at))), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM deals
),
states AS (
    SELECT m.month, v.*, row_number() OVER (PARTITION BY m.month, v.deal_id ORDER BY v.modified_at DESC) AS rn
    FROM months m JOIN versions v ON timezone('UTC', v.modified_at) < m.month + INTERVAL 1 MONTH
)
SELECT month, pipeline_stage, count(*) AS deals,
       CAST(sum(CASE WHEN monthly_amount IS NULL THEN 0
                     WHEN lease_term IS NOT NULL THEN monthly_amount * lease_term
                     WHEN contains(lower(product), 'team') THEN monthly_amount * 12
                     WHEN contains(lower(product), 'share') THEN monthly_amount * 3
                     ELSE 0 END) AS DECIMAL(38,2)) AS contract_value
FROM states
WHERE rn = 1 AND (pipeline_stage IS NULL OR pipeline_stage NOT IN ('Closed Won', 'Closed Lost'))
GROUP BY month, pipeline_stage
