-- uses: catalog_latest_records
SELECT CAST(row_number() OVER (ORDER BY weighted_rating DESC, coalesce(votes, 0) DESC, movie_id) AS INTEGER)
           AS overall_rank,
       movie_id, title, rating, year, votes, weighted_rating
FROM (SELECT *, CAST(coalesce(votes, 0) AS DOUBLE) AS weight,
             (weight * rating + 1000 * avg(rating) OVER ()) / (weight + 1000) AS weighted_rating
      FROM catalog_latest_records)
QUALIFY overall_rank <= 100
