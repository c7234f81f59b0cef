SELECT r.business_id, any_value(b.name) AS business_name, date_trunc('month', r.review_ts)::DATE AS month,
       count(*) AS reviews, round(avg(r.stars), 2) AS avg_stars, count(DISTINCT r.user_id) AS distinct_authors
FROM slv_review r JOIN slv_business b ON r.business_id = b.business_id
GROUP BY r.business_id, date_trunc('month', r.review_ts)::DATE
