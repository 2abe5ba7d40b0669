-- Engagements in the window for Team or Share in London or Dallas.
SELECT CAST(coalesce(sum(engagements), 0) AS BIGINT) AS engagements FROM sales_detail
WHERE engagement_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
  AND (contains(product, 'Team') OR contains(product, 'Share'))
  AND (contains(city, 'London') OR contains(city, 'Dallas'))
