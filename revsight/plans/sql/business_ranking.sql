SELECT business_id, business_name, city, reviews, weighted_rating, rank, clean_reviews, clean_rating, clean_rank,
       rank - clean_rank AS rank_change
FROM (
  SELECT *, row_number() OVER (ORDER BY weighted_rating DESC, reviews DESC, business_id) AS rank,
         row_number() OVER (ORDER BY clean_rating DESC, clean_reviews DESC, business_id) AS clean_rank
  FROM (
    SELECT business_id, any_value(business_name) AS business_name, any_value(city) AS city, count(*) AS reviews,
           round((sum(stars) + 50 * c) / (count(*) + 50), 4) AS weighted_rating,
           count(*) FILTER (NOT requires_investigation) AS clean_reviews,
           round((coalesce(sum(stars) FILTER (NOT requires_investigation), 0) + 50 * c)
                 / (count(*) FILTER (NOT requires_investigation) + 50), 4) AS clean_rating
    FROM mart, (SELECT avg(stars) AS c FROM mart)
    GROUP BY business_id, c))
