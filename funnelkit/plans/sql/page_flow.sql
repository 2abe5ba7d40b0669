-- Steps between successive pages of a visit, with an entry and an exit for each visit.
WITH pages AS (
    SELECT DISTINCT visit_id, hit_number, coalesce(split_part(page_path, '?', 1), '(not set)') AS page
    FROM hits WHERE visit_id IN (SELECT visit_id FROM sessions)
),
steps AS (
    SELECT visit_id, page AS from_page,
           coalesce(lead(page) OVER (PARTITION BY visit_id ORDER BY hit_number), '(exit)') AS to_page FROM pages
    UNION ALL
    SELECT visit_id, '(entry)', arg_min(page, hit_number) FROM pages GROUP BY visit_id
),
flow AS (
    SELECT from_page, to_page, count(*) AS steps, count(DISTINCT visit_id) AS visits FROM steps GROUP BY ALL
)
SELECT *, steps / sum(steps) OVER (PARTITION BY from_page) AS share FROM flow
