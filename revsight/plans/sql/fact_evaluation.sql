SELECT sha256(e.review_id || '||' || e.rule_version_id || '||' || 'run-2022-03-22-a') AS evaluation_id, e.review_id,
       sha256(r.business_id) AS business_key, sha256(r.user_id) AS user_key, sha256(e.rule_version_id) AS rule_key,
       sha256('run-2022-03-22-a') AS run_key, e.evaluation_result, e.risk_score, r.stars,
       r.review_ts::DATE AS review_date, 1 AS evaluation_count
FROM evaluations e LEFT JOIN slv_review r ON e.review_id = r.review_id
