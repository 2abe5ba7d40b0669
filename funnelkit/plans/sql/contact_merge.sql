-- One row per person: contacts with the same email, and what is linked to any of them.
WITH keyed AS (
    SELECT *, coalesce(nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), ''), ' ' || contact_id) AS key FROM contacts
), people AS (
    SELECT contact_id, first_value(contact_id) OVER (PARTITION BY key ORDER BY create_date, contact_id) AS person_id FROM keyed
), cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn FROM deals) WHERE rn = 1
), d AS (SELECT person_id, count(*) AS n FROM cur JOIN people USING (contact_id) GROUP BY ALL
), e AS (SELECT person_id, count(DISTINCT engagement_id) AS n FROM engagement_contacts JOIN people USING (contact_id) GROUP BY ALL
), s AS (SELECT person_id, count(*) AS n FROM sales_summary JOIN people USING (contact_id) GROUP BY ALL
), p AS (SELECT person_id, count(*) AS contacts FROM people GROUP BY ALL)
SELECT p.person_id, c.create_date, p.contacts, coalesce(d.n, 0) AS deals, coalesce(e.n, 0) AS engagements, coalesce(s.n, 0) AS assignments
FROM p JOIN contacts c ON c.contact_id = p.person_id LEFT JOIN d USING (person_id) LEFT JOIN e USING (person_id) LEFT JOIN s USING (person_id)
