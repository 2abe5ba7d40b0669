-- Tours and intro calls per UTC creation month, with distinct contacts.
WITH x AS (
    SELECT ec.contact_id,
           CASE WHEN contains(lower(m.title), 'excited for your tour') THEN 'Tour' ELSE 'Call' END AS meeting_type,
           e.created_at
    FROM meetings m
    JOIN engagement_contacts ec ON ec.engagement_id = m.engagement_id
    JOIN contacts c ON c.contact_id = ec.contact_id
    JOIN engagements e ON e.engagement_id = m.engagement_id
    WHERE contains(lower(m.title), 'excited for your tour') OR contains(lower(m.title), 'learn more about acme')
    GROUP BY ALL
)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS month, meeting_type,
       count(*) AS meetings, count(DISTINCT contact_id) AS contacts
FROM x GROUP BY ALL
