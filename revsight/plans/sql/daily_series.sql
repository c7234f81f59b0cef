SELECT s.review_date, coalesce(d.reviews, 0) AS reviews, coalesce(d.reviews_with_signal, 0) AS reviews_with_signal,
       coalesce(d.reviews_to_investigate, 0) AS reviews_to_investigate, coalesce(d.p1, 0) AS p1,
       coalesce(d.p2, 0) AS p2, coalesce(d.p3, 0) AS p3, d.mean_risk_score, d.signal_rate_pct, d.investigation_rate_pct
FROM (SELECT unnest(generate_series(max(review_date) - INTERVAL 89 DAY, max(review_date)::TIMESTAMP,
                                    INTERVAL 1 DAY))::DATE AS review_date FROM mart) s
LEFT JOIN (SELECT review_date, count(*) AS reviews,
                  count(*) FILTER (WHERE signal_count >= 1) AS reviews_with_signal,
                  count(*) FILTER (WHERE requires_investigation) AS reviews_to_investigate,
                  count(*) FILTER (WHERE investigation_priority = 'P1') AS p1,
                  count(*) FILTER (WHERE investigation_priority = 'P2') AS p2,
                  count(*) FILTER (WHERE investigation_priority = 'P3') AS p3,
                  round(avg(weighted_risk_score::DECIMAL(18,4)), 4)::DOUBLE AS mean_risk_score,
                  round(100.0 * count(*) FILTER (WHERE signal_count >= 1) / count(*), 2) AS signal_rate_pct,
                  round(100.0 * count(*) FILTER (WHERE requires_investigation) / count(*), 2) AS investigation_rate_pct
           FROM mart GROUP BY review_date) d ON s.review_date = d.review_date
