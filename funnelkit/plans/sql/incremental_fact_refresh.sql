-- The whole fact, as a full rebuild defines it.
SELECT * FROM fact
