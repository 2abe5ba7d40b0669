-- Inside-sales assignments with a first task in the standard window and non-null product and city.
SELECT * FROM sales_summary WHERE first_task_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' AND product IS NOT NULL AND city IS NOT NULL
