-- Tours and intro calls: latest start per contact, meeting type and creation time.
SELECT c.contact_id, c.email, c.service, c.location, c.analytics_source,
       CASE WHEN contains(lower(m.title), 'excited for your tour') THEN 'Tour' ELSE 'Call' END AS meeting_type,
       e.created_at, max(m.start_time) AS tour_time
FROM meetings m
JOIN engagement_contacts ec ON ec.engagement_id = m.engagement_id
JOIN contacts c ON c.contact_id = ec.contact_id
JOIN engagements e ON e.engagement_id = m.engagement_id
WHERE contains(lower(m.title), 'excited for your tour') OR contains(lower(m.title), 'learn more about acme')
GROUP BY ALL
