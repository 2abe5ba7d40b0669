-- Days from contact creation to close of won marketing deals, per site city and stated product.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn FROM deals) WHERE rn = 1
),
won AS (
    SELECT coalesce(city, 'Not Specified') AS city, coalesce(replace(product, 'Acme ', ''), 'Not Specified') AS product,
           CAST(close_date - contact_create_date AS DOUBLE) AS days
    FROM cur
    WHERE acquisition_channel = 'Marketing' AND pipeline_stage = 'Closed Won'
      AND close_date IS NOT NULL AND contact_create_date IS NOT NULL
)
SELECT city, product, count(*) AS deals, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM won GROUP BY city, product
