SELECT business_id, month, landed, valid, quarantined, duplicates, logical_duplicates, signalled, investigated,
       round(100.0 * quarantined / landed, 2) AS quarantined_pct,
       round(100.0 * signalled / nullif(valid, 0), 2) AS signalled_pct,
       round(100.0 * investigated / nullif(valid, 0), 2) AS investigated_pct
FROM (
  SELECT f.business_id, CAST(date_trunc('month', f.review_ts) AS DATE) AS month, count(*) AS landed,
         count(*) FILTER (f.reject_reason IS NULL) AS valid,
         count(*) FILTER (f.reject_reason IS NOT NULL) AS quarantined,
         count(*) FILTER (f.reject_reason = 'DUPLICATE_REVIEW_ID') AS duplicates,
         count(*) FILTER (f.reject_reason IS NULL AND f.logical_group_size > 1) AS logical_duplicates,
         count(*) FILTER (f.reject_reason IS NULL AND r.signal_count >= 1) AS signalled,
         count(*) FILTER (f.reject_reason IS NULL AND r.requires_investigation) AS investigated
  FROM review_flagged f LEFT JOIN risk r ON f.reject_reason IS NULL AND f.review_id = r.review_id
  GROUP BY ALL)
