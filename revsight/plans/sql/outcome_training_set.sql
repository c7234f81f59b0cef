SELECT f.review_id, o.outcome = 'CONFIRMED' AS confirmed, o.decided_at,
       c.author_reviews, c.author_reviews_30m, c.author_business_reviews, c.text_repeats, c.business_reviews_day,
       c.rating AS business_rating_before, abs(f.stars - c.rating) AS rating_deviation_before, f.account_age_days, f.text_length
FROM features f
JOIN final_outcome o ON o.review_id = f.review_id
JOIN (
  SELECT review_id,
         CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id ORDER BY review_ts) END AS author_reviews,
         CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id ORDER BY epoch(review_ts)
              RANGE BETWEEN 1800 PRECEDING AND CURRENT ROW) END AS author_reviews_30m,
         CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id, business_id ORDER BY review_ts) END
             AS author_business_reviews,
         CASE WHEN normalized_text_hash IS NULL THEN 0
              ELSE count(*) OVER (PARTITION BY normalized_text_hash ORDER BY review_ts) END AS text_repeats,
         count(*) OVER (PARTITION BY business_id, review_date ORDER BY review_ts) AS business_reviews_day,
         avg(stars) OVER (PARTITION BY business_id ORDER BY epoch(review_ts)
              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rating
  FROM features) c ON c.review_id = f.review_id
