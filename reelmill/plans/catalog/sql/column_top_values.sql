SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value) AS INTEGER) AS value_rank,
       raw_value, count(*) AS value_count, count(*) / (SELECT count(*) FROM movies_raw) AS row_share
FROM movies_raw UNPIVOT (raw_value FOR column_name IN (id, name, score, category, release_date, rating_num))
GROUP BY column_name, raw_value
QUALIFY value_rank <= 10
