SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, coalesce(p.n, 0) AS reviews_both,
       round(100.0 * coalesce(p.n, 0) / nullif(ta.n, 0), 2) AS pct_of_a,
       round(100.0 * coalesce(p.n, 0) / nullif(tb.n, 0), 2) AS pct_of_b,
       round(coalesce(p.n, 0)::DOUBLE / nullif(coalesce(ta.n, 0) + coalesce(tb.n, 0) - coalesce(p.n, 0), 0), 4) AS jaccard
FROM rule_versions a CROSS JOIN rule_versions b
LEFT JOIN (SELECT x.r AS ra, y.r AS rb, count(*) AS n
           FROM (SELECT review_id, unnest(signal_rules) AS r FROM risk) x
           JOIN (SELECT review_id, unnest(signal_rules) AS r FROM risk) y ON x.review_id = y.review_id
           GROUP BY 1, 2) p ON p.ra = a.rule_id AND p.rb = b.rule_id
LEFT JOIN (SELECT r, count(*) AS n FROM (SELECT unnest(signal_rules) AS r FROM risk) GROUP BY r) ta ON ta.r = a.rule_id
LEFT JOIN (SELECT r, count(*) AS n FROM (SELECT unnest(signal_rules) AS r FROM risk) GROUP BY r) tb ON tb.r = b.rule_id
