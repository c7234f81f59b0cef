SELECT t.business_id, max(t.year) FILTER (WHERE rn = 2) AS prev_year, max(t.year) FILTER (WHERE rn = 1) AS last_year,
       max(signal_rate_pct) FILTER (WHERE rn = 2) AS prev_rate_pct,
       max(signal_rate_pct) FILTER (WHERE rn = 1) AS last_rate_pct,
       round(max(signal_rate_pct) FILTER (WHERE rn = 1) - max(signal_rate_pct) FILTER (WHERE rn = 2), 2) AS change_pts,
       any_value(p.rate) AS platform_rate_last_year
FROM (SELECT y.*, row_number() OVER (PARTITION BY business_id ORDER BY year DESC) AS rn
      FROM yearly y, (SELECT max(review_date) AS last FROM mart) l
      WHERE y.reviews >= 10 AND (y.year < year(l.last) OR (month(l.last) = 12 AND day(l.last) = 31))) t
LEFT JOIN (SELECT year(review_date) AS year, round(100.0 * count(*) FILTER (WHERE signal_count >= 1) / count(*), 2) AS rate
           FROM mart GROUP BY 1) p ON p.year = t.year AND t.rn = 1
WHERE rn <= 2
GROUP BY t.business_id HAVING count(*) = 2
