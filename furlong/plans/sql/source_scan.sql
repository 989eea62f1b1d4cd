-- The race-card source exactly as stored.
SELECT * FROM kol_den1
