-- Marketing tours per start month and site city, with those followed by a deal and by a win.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn FROM deals) WHERE rn = 1
),
t AS (
    SELECT ec.contact_id, e.created_at, max(m.start_time) AS tour_time
    FROM meetings m
    JOIN engagement_contacts ec ON ec.engagement_id = m.engagement_id
    JOIN contacts c ON c.contact_id = ec.contact_id
    JOIN engagements e ON e.engagement_id = m.engagement_id
    WHERE contains(lower(m.title), 'excited for your tour') AND c.acquisition_channel = 'Marketing'
    GROUP BY ec.contact_id, e.created_at
),
d AS (
    SELECT t.contact_id, CAST(timezone('UTC', t.tour_time) AS DATE) AS tour_date, coalesce(g.city, 'Not Specified') AS city
    FROM t JOIN contacts c ON c.contact_id = t.contact_id LEFT JOIN geo g ON g.location_id = c.location_id
    WHERE t.tour_time IS NOT NULL
)
SELECT CAST(date_trunc('month', d.tour_date) AS DATE) AS month, d.city, count(*) AS tours,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cur WHERE cur.contact_id = d.contact_id AND cur.create_date >= d.tour_date)) AS tours_with_deal,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cur WHERE cur.contact_id = d.contact_id AND cur.pipeline_stage = 'Closed Won' AND cur.close_date >= d.tour_date)) AS tours_won,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cur WHERE cur.contact_id = d.contact_id AND cur.create_date >= d.tour_date)) AS DOUBLE) / count(*) AS deal_rate,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cur WHERE cur.contact_id = d.contact_id AND cur.pipeline_stage = 'Closed Won' AND cur.close_date >= d.tour_date)) AS DOUBLE) / count(*) AS win_rate
FROM d GROUP BY 1, 2
