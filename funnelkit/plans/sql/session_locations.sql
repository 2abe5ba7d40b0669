-- Sessions per UTC day, medium, source, campaign and continent, and those that viewed each city's pages.
WITH f AS (
    SELECT visit_id,
           bool_or(contains(page_path, 'dallas') OR contains(page_path, 'park-district')) AS d,
           bool_or(contains(page_path, 'irvine') OR contains(page_path, 'park-place') OR contains(page_path, 'orange_county')) AS i,
           bool_or(contains(page_path, 'london') OR contains(page_path, 'hammersmith') OR contains(page_path, 'st-mary') OR contains(page_path, 'st-martin')) AS l
    FROM hits GROUP BY visit_id
)
SELECT CAST(timezone('UTC', s.visit_start_time) AS DATE) AS visit_date, s.medium, s.source, s.campaign, s.continent,
       count(DISTINCT s.visit_id) AS visits,
       count(DISTINCT s.visit_id) FILTER (WHERE f.d) AS dallas_visits,
       count(DISTINCT s.visit_id) FILTER (WHERE f.i) AS irvine_visits,
       count(DISTINCT s.visit_id) FILTER (WHERE f.l) AS london_visits
FROM sessions s LEFT JOIN f ON f.visit_id = s.visit_id
GROUP BY ALL
