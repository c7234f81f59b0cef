SELECT business_id, year, reviews, reviews_with_signal, signal_rate_pct FROM yearly
