-- uses: distinct_samples
SELECT run_id, count(*) OVER so_far AS completed, count(*) FILTER (succeeded) OVER so_far AS ok,
       finished_at AS reached_at
FROM distinct_samples
WINDOW so_far AS (PARTITION BY run_id ORDER BY finished_at, sample_id)
QUALIFY completed % 500 = 0 OR completed = count(*) OVER (PARTITION BY run_id)
