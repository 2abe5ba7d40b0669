-- Assignments per review outcome.
SELECT review, count(*) AS rows FROM sales_summary WHERE first_task_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' AND product IS NOT NULL AND city IS NOT NULL GROUP BY review
