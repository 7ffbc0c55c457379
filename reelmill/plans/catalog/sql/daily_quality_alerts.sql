-- uses: standard_rows
WITH days AS (
    SELECT CAST(crawled_at AS DATE) AS crawl_day, count(*) AS raw_count,
           count(*) FILTER (title IS NULL OR rating IS NULL OR isnan(rating)) AS removed
    FROM standard_rows
    GROUP BY ALL
)
SELECT today.crawl_day, today.raw_count, today.removed, today.removed / today.raw_count AS removed_share,
       sum(earlier.removed) / sum(earlier.raw_count) AS baseline_share,
       coalesce(today.removed * sum(earlier.raw_count) > 2 * sum(earlier.removed) * today.raw_count, false) AS alert
FROM days today
LEFT JOIN days earlier ON today.crawl_day - earlier.crawl_day BETWEEN 1 AND 7
GROUP BY today.crawl_day, today.raw_count, today.removed
