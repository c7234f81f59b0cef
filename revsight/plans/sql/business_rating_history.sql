SELECT business_id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY business_id ORDER BY min(day)) - 1 AS valid_to,
       any_value(rating) AS displayed_rating, sum(n)::BIGINT AS reviews,
       lead(min(day)) OVER (PARTITION BY business_id ORDER BY min(day)) IS NULL AS is_current
FROM (
  SELECT *, count(*) FILTER (rating IS DISTINCT FROM earlier) OVER (PARTITION BY business_id ORDER BY day) AS period
  FROM (
    SELECT *, lag(rating) OVER (PARTITION BY business_id ORDER BY day) AS earlier
    FROM (
      SELECT business_id, review_ts::DATE AS day, count(*) AS n,
             floor(2 * sum(sum(stars)) OVER so_far / sum(count(*)) OVER so_far + 0.5) / 2 AS rating
      FROM slv_review GROUP BY business_id, review_ts::DATE
      WINDOW so_far AS (PARTITION BY business_id ORDER BY review_ts::DATE))))
GROUP BY business_id, period
