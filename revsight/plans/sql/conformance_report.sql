SELECT 'quarantine' AS section, reject_reason AS item, count(*)::BIGINT AS value,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2)::DOUBLE AS pct,
       NULL::TIMESTAMP AS first_ts, NULL::TIMESTAMP AS last_ts
FROM review_flagged WHERE reject_reason IS NOT NULL GROUP BY reject_reason
UNION ALL
SELECT 'coverage', CASE WHEN user_in_sample THEN 'in_sample' ELSE 'not_in_sample' END, count(*)::BIGINT,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2)::DOUBLE, NULL, NULL
FROM slv_review GROUP BY 2
UNION ALL
SELECT 'logical', 'duplicate_rows', count(*) FILTER (WHERE is_logical_duplicate)::BIGINT,
       round(count(*) FILTER (WHERE is_logical_duplicate) * 100.0 / count(*), 2)::DOUBLE, NULL, NULL
FROM slv_review
UNION ALL
SELECT 'logical', 'groups', count(DISTINCT logical_hash) FILTER (WHERE is_logical_duplicate)::BIGINT, NULL, NULL, NULL
FROM slv_review
UNION ALL
SELECT 'checkin', 'events', count(*)::BIGINT, NULL, min(checkin_ts), max(checkin_ts)
FROM (SELECT try_strptime(trim(item), '%Y-%m-%d %H:%M:%S') AS checkin_ts
      FROM (SELECT unnest(string_split(date, ',')) AS item FROM brz_checkin WHERE date IS NOT NULL))
UNION ALL
SELECT 'checkin', 'businesses', count(DISTINCT business_id)::BIGINT, NULL, NULL, NULL
FROM (SELECT business_id, unnest(string_split(date, ',')) AS item FROM brz_checkin WHERE date IS NOT NULL)
