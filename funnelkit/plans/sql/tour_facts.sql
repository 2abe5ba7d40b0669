-- The tour rows of the fact, created and scheduled.
SELECT * FROM fact WHERE measure IN ('tour_created', 'tour_scheduled')
