-- Leads, tours, opportunities, wins and won contract value per first-touch analytics source.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn FROM deals) WHERE rn = 1
),
src AS (SELECT contact_id, coalesce(analytics_source, 'Not Specified') AS source, acquisition_channel FROM contacts),
t AS (
    SELECT ec.contact_id, e.created_at
    FROM meetings m
    JOIN engagement_contacts ec ON ec.engagement_id = m.engagement_id
    JOIN contacts c ON c.contact_id = ec.contact_id
    JOIN engagements e ON e.engagement_id = m.engagement_id
    WHERE contains(lower(m.title), 'excited for your tour') AND c.acquisition_channel = 'Marketing'
    GROUP BY ec.contact_id, e.created_at
),
d AS (
    SELECT coalesce(s.source, 'Not Specified') AS source, cur.pipeline_stage = 'Closed Won' AS won,
           CASE WHEN monthly_amount IS NOT NULL AND lease_term IS NOT NULL THEN monthly_amount * lease_term
                WHEN monthly_amount IS NOT NULL AND lease_term IS NULL AND contains(lower(product), 'team') THEN monthly_amount * 12
                WHEN monthly_amount IS NOT NULL AND lease_term IS NULL AND contains(lower(product), 'share') THEN monthly_amount * 3
                ELSE 0 END AS value
    FROM cur LEFT JOIN src s ON s.contact_id = cur.contact_id
    WHERE cur.acquisition_channel = 'Marketing'
),
parts AS (
    SELECT source, count(*) AS leads, 0 AS tours, 0 AS opptys, 0 AS won, CAST(0 AS DECIMAL(38,2)) AS revenue
    FROM src WHERE acquisition_channel = 'Marketing' GROUP BY source
    UNION ALL
    SELECT s.source, 0, count(*), 0, 0, CAST(0 AS DECIMAL(38,2)) FROM t JOIN src s ON s.contact_id = t.contact_id GROUP BY s.source
    UNION ALL
    SELECT source, 0, 0, count(*), count(*) FILTER (WHERE won), CAST(coalesce(sum(value) FILTER (WHERE won), 0) AS DECIMAL(38,2))
    FROM d GROUP BY source
)
SELECT source, sum(leads) AS leads, sum(tours) AS tours, sum(opptys) AS opptys, sum(won) AS won,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN sum(leads) <> 0 THEN CAST(sum(won) AS DOUBLE) / sum(leads) END AS lead_to_won
FROM parts GROUP BY source
