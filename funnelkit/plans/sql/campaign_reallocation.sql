-- Session counts reassigned to a city its campaign names; the rest unassigned.
WITH u AS (
    SELECT visit_date, medium, source, campaign, continent, visits,
           CASE WHEN coalesce(contains(lower(campaign), 'dallas'), false) THEN visits ELSE dallas_visits END AS dallas,
           CASE WHEN coalesce(contains(lower(campaign), 'irvine'), false) THEN visits ELSE irvine_visits END AS irvine,
           CASE WHEN coalesce(contains(lower(campaign), 'london'), false) THEN visits ELSE london_visits END AS london
    FROM located
)
SELECT visit_date, medium, source, campaign, continent, 'unassigned' AS location, visits - dallas - irvine - london AS visits FROM u
UNION ALL SELECT visit_date, medium, source, campaign, continent, 'dallas', dallas FROM u
UNION ALL SELECT visit_date, medium, source, campaign, continent, 'irvine', irvine FROM u
UNION ALL SELECT visit_date, medium, source, campaign, continent, 'london', london FROM u
