SELECT business_id, review_date, business_reviews_day, business_avg_daily_reviews, business_std_daily_reviews,
       business_reviews_day / business_avg_daily_reviews AS business_spike_ratio,
       CASE WHEN business_std_daily_reviews <> 0 THEN (business_reviews_day - business_avg_daily_reviews)
            / business_std_daily_reviews END AS business_day_zscore
FROM spikes
