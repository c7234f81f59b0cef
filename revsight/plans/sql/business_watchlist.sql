SELECT k.business_id, k.business_name, k.reviews, k.reviews_with_signal, k.reviews_to_investigate, k.mean_risk_score,
       k.signal_rate_pct, k.business_id IN (SELECT business_id FROM top_cases_list) AS in_top_cases,
       k.business_id IN (SELECT business_id FROM top_rate_list) AS in_top_rate
FROM kpi k
WHERE k.business_id IN (SELECT business_id FROM top_cases_list) OR k.business_id IN (SELECT business_id FROM top_rate_list)
