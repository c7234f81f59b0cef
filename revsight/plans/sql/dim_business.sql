SELECT sha256(business_id) AS business_key, business_id, name, city, state, stars,
       review_count AS source_review_count, is_open, categories
FROM slv_business
