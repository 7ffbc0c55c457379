-- Every sample once.
SELECT DISTINCT *, status BETWEEN 200 AND 499 AS succeeded FROM load_samples
