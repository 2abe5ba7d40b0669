-- Marketing leads and paid leads per creation day, each contact once.
SELECT create_date, count(DISTINCT contact_id) AS leads,
       count(DISTINCT contact_id) FILTER (WHERE digital_channel = 'Paid') AS paid_leads
FROM contacts WHERE acquisition_channel = 'Marketing' GROUP BY create_date
