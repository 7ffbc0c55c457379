-- uses: cleaned_rows
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM (VALUES ('rating'), ('year'), ('votes')) names(column_name)
LEFT JOIN (SELECT unnest(['rating', 'year', 'votes']) AS column_name, unnest([rating, year, votes]) AS value
           FROM cleaned_rows) USING (column_name)
GROUP BY column_name
