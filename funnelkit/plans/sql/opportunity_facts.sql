-- The opptys rows of the fact.
SELECT * FROM fact WHERE measure = 'opptys'
