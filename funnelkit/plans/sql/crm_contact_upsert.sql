-- Newest sync of every contact.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY synced_at DESC) AS rn FROM contacts
) WHERE rn = 1
