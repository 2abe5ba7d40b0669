-- Each marketing contact with correlated facts about its tasks, tours and deals.
WITH current AS (
    SELECT *, CASE WHEN monthly_amount IS NULL THEN 0
                   WHEN lease_term IS NOT NULL THEN monthly_amount * lease_term
                   WHEN contains(lower(product), 'team') THEN monthly_amount * 12
                   WHEN contains(lower(product), 'share') THEN monthly_amount * 3
                   ELSE 0 END AS contract_value
    FROM deals QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) = 1
),
tours AS (
    SELECT l.contact_id, e.created_at, max(m.start_time) AS tour_time
    FROM meetings m JOIN engagements e USING (engagement_id) JOIN engagement_contacts l USING (engagement_id)
    WHERE contains(lower(m.title), 'excited for your tour')
    GROUP BY ALL
),
facts AS (
    SELECT c.contact_id, c.create_date AS lead_date,
           (SELECT min(first_task_date) FROM sales_summary s WHERE s.contact_id = c.contact_id) AS first_task_date,
           (SELECT count(*) FROM tours t WHERE t.contact_id = c.contact_id) AS tours,
           (SELECT CAST(timezone('UTC', min(tour_time)) AS DATE) FROM tours t WHERE t.contact_id = c.contact_id) AS first_tour_date,
           (SELECT count(*) FROM current d WHERE d.contact_id = c.contact_id) AS deals,
           (SELECT min(create_date) FROM current d WHERE d.contact_id = c.contact_id) AS first_deal_date,
           (SELECT count(*) FROM current d WHERE d.contact_id = c.contact_id AND pipeline_stage = 'Closed Won') AS won_deals,
           (SELECT min(close_date) FROM current d WHERE d.contact_id = c.contact_id AND pipeline_stage = 'Closed Won') AS first_won_date,
           (SELECT coalesce(sum(contract_value), 0) FROM current d WHERE d.contact_id = c.contact_id AND pipeline_stage = 'Closed Won') AS won_value
    FROM contacts c WHERE c.acquisition_channel = 'Marketing'
)
SELECT *, CASE WHEN won_deals > 0 THEN 'won' WHEN tours > 0 THEN 'tour_created' WHEN deals > 0 THEN 'opptys' ELSE 'leads' END AS furthest_stage
FROM facts
