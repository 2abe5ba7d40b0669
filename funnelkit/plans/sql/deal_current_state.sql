-- Current version of every deal with its version count and first version time.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn,
           count(DISTINCT modified_at) OVER (PARTITION BY deal_id) AS versions,
           min(modified_at) OVER (PARTITION BY deal_id) AS first_seen
    FROM deals
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
