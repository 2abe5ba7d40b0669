-- Raw totals of each measure, the parts that the fact lacks or repeats, and the fact's own totals.
WITH regions AS (
    SELECT city, count(DISTINCT (country, region)) AS triples, count(DISTINCT region) AS regions FROM geo
    WHERE city IS NOT NULL AND country IS NOT NULL AND region IS NOT NULL GROUP BY city
),
current AS (
    SELECT *, replace(product, 'Acme ', '') AS label,
           CASE WHEN monthly_amount IS NULL THEN 0
                WHEN lease_term IS NOT NULL THEN monthly_amount * lease_term
                WHEN contains(lower(product), 'team') THEN monthly_amount * 12
                WHEN contains(lower(product), 'share') THEN monthly_amount * 3
                ELSE 0 END AS contract_value
    FROM deals QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) = 1
),
tours AS (
    SELECT DISTINCT l.contact_id, e.created_at
    FROM meetings m JOIN engagements e USING (engagement_id) JOIN engagement_contacts l USING (engagement_id)
    JOIN contacts c ON c.contact_id = l.contact_id
    WHERE contains(lower(m.title), 'excited for your tour') AND c.acquisition_channel = 'Marketing'
),
items AS (
    SELECT 'marketing_spend' AS measure, coalesce(team, 0) + coalesce(share, 0) + coalesce(meet, 0) AS amount,
           coalesce((SELECT triples FROM regions r WHERE r.city = CASE WHEN contains(lower(market), 'dallas') THEN 'Dallas'
               WHEN contains(lower(market), 'irvine') THEN 'Irvine' WHEN contains(lower(market), 'london') THEN 'London' END), 1) AS copies,
           true AS credited
    FROM spend
    UNION ALL
    SELECT 'web_traffic', 1, coalesce((SELECT regions FROM regions r WHERE r.city = v.city), 0),
           coalesce(product, 'Not Specified') IN ('Team', 'Share', 'Meet', 'Not Specified')
    FROM (SELECT DISTINCT visitor_id, visit_date, unit, city, product, is_paid FROM web_visits) v
    UNION ALL SELECT 'leads', 1, 1, true FROM contacts WHERE acquisition_channel = 'Marketing'
    UNION ALL SELECT 'tour_created', 1, 1, true FROM tours
    UNION ALL SELECT 'tour_scheduled', 1, 1, true FROM tours
    UNION ALL SELECT 'opptys', 1, 1, true FROM current WHERE acquisition_channel = 'Marketing'
    UNION ALL SELECT 'won', 1, 1, true FROM current WHERE acquisition_channel = 'Marketing' AND pipeline_stage = 'Closed Won'
    UNION ALL
    SELECT 'deal_revenue', contract_value, 1,
           coalesce(regexp_matches(lower(label), 'team|meet|share') OR label = 'Not Specified', false)
    FROM current WHERE acquisition_channel = 'Marketing' AND pipeline_stage = 'Closed Won'
),
ledger AS (
    SELECT measure, sum(amount) AS source, sum(CASE WHEN copies = 0 THEN amount ELSE 0 END) AS unplaced,
           sum(CASE WHEN copies > 0 AND NOT credited THEN amount ELSE 0 END) AS uncredited,
           sum(CASE WHEN copies > 0 AND credited THEN amount * (copies - 1) ELSE 0 END) AS duplicated
    FROM items GROUP BY measure
)
SELECT m.measure, coalesce(source, 0) AS source, coalesce(unplaced, 0) AS unplaced, coalesce(uncredited, 0) AS uncredited,
       coalesce(duplicated, 0) AS duplicated,
       coalesce((SELECT sum(value) FROM fact f WHERE f.measure = m.measure), 0) AS fact,
       coalesce((SELECT sum(value) FROM fact f WHERE f.measure = m.measure AND event_date IS NULL), 0) AS undated,
       coalesce((SELECT sum(value) FROM fact f WHERE f.measure = m.measure AND city = 'Not Specified'), 0) AS without_city
FROM (VALUES ('marketing_spend'), ('web_traffic'), ('leads'), ('opptys'), ('tour_created'), ('tour_scheduled'), ('won'), ('deal_revenue')) m(measure)
LEFT JOIN ledger USING (measure)
