SELECT month, sum(reviews)::BIGINT AS total_reviews, count(*) AS businesses,
       -- Whole hundredths, so that a mean on a half rounds up exactly.
       (2 * sum(round(100 * avg_stars)::BIGINT) + count(*)) // (2 * count(*)) / 100.0 AS mean_of_business_means
FROM (SELECT r.business_id, date_trunc('month', r.review_ts)::DATE AS month, count(*) AS reviews,
             round(avg(r.stars), 2) AS avg_stars
      FROM slv_review r JOIN slv_business b ON r.business_id = b.business_id
      GROUP BY 1, 2)
GROUP BY month
