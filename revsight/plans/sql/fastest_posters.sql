SELECT review_id, user_id, business_id, rating_deviation, account_age_days, user_reviews_30m, user_reviews_1h,
       user_reviews_24h, user_business_concentration, text_repeat_count, business_reviews_day, business_spike_ratio
FROM features ORDER BY user_reviews_30m DESC NULLS LAST, review_id LIMIT 100
