-- Counts the samples in flight at every instant at which one was sent.
-- uses: distinct_samples
WITH levels AS (
    SELECT instants.run_id, instant, count(*) AS in_flight
    FROM (SELECT DISTINCT run_id, sent_at AS instant FROM distinct_samples) instants
    JOIN distinct_samples ON distinct_samples.run_id = instants.run_id AND sent_at <= instant AND instant < finished_at
    GROUP BY ALL
)
SELECT run_id, concurrency, coalesce(max(in_flight), 0) AS peak_in_flight,
       first(instant ORDER BY in_flight DESC, instant) AS first_peak_at, peak_in_flight >= concurrency AS reached_target
FROM load_runs LEFT JOIN levels USING (run_id)
GROUP BY run_id, concurrency
