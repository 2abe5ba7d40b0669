-- The deal_revenue rows of the fact.
SELECT * FROM fact WHERE measure = 'deal_revenue'
