SELECT business_id, any_value(business_name) AS business_name, count(*) AS reviews,
       count(*) FILTER (WHERE signal_count >= 1) AS reviews_with_signal,
       count(*) FILTER (WHERE requires_investigation) AS reviews_to_investigate,
       count(*) FILTER (WHERE investigation_priority = 'P1') AS p1,
       count(*) FILTER (WHERE investigation_priority = 'P2') AS p2,
       count(*) FILTER (WHERE investigation_priority = 'P3') AS p3,
       round(avg(weighted_risk_score::DECIMAL(18,4)), 4)::DOUBLE AS mean_risk_score,
       round(100.0 * count(*) FILTER (WHERE signal_count >= 1) / count(*), 2) AS signal_rate_pct,
       round(100.0 * count(*) FILTER (WHERE requires_investigation) / count(*), 2) AS investigation_rate_pct,
       max(weighted_risk_score) AS max_risk_score
FROM mart GROUP BY business_id
