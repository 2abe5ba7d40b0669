-- Box statistics of hours to first completed task per review outcome.
WITH v AS (
    SELECT review, time_to_first_completed_task AS v FROM sales_summary
    WHERE first_task_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' AND product IS NOT NULL AND city IS NOT NULL AND time_to_first_completed_task IS NOT NULL
),
q AS (
    SELECT review, count(*) AS n,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY review
)
SELECT q.review, q.n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE NOT (v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))) AS outliers
FROM q JOIN v ON v.review IS NOT DISTINCT FROM q.review
GROUP BY q.review, q.n, q.q1, q.median, q.q3
