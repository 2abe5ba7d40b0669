-- Contract value of every deal's current version.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn FROM deals) WHERE rn = 1
)
SELECT deal_id,
       CAST(CASE WHEN monthly_amount IS NOT NULL AND lease_term IS NOT NULL THEN monthly_amount * lease_term
                 WHEN monthly_amount IS NOT NULL AND lease_term IS NULL AND contains(lower(product), 'team') THEN monthly_amount * 12
                 WHEN monthly_amount IS NOT NULL AND lease_term IS NULL AND contains(lower(product), 'share') THEN monthly_amount * 3
                 ELSE 0 END AS DECIMAL(24,2)) AS contract_value
FROM cur
