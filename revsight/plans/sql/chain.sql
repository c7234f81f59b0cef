-- Shared steps of the lakehouse chain, stated in DuckDB SQL over the raw tables.
-- Run parameters match the library's default run context.
WITH
params AS (
    SELECT 'brz-2022-03-22-a' AS bronze_execution_id,
           'slv-2022-03-22-a' AS silver_execution_id,
           TIMESTAMP '2022-03-22 02:00:00' AS processed_at,
           'feat-2022-03-22-a' AS feature_execution_id,
           'run-2022-03-22-a' AS evaluation_run_id,
           TIMESTAMP '2022-03-22 04:00:00' AS evaluated_at
),
-- Bronze: record checksum = SHA-256 of the source columns as JSON, keys in name order.
brz_business AS (
    SELECT f.*, landing_file AS _source_file,
           sha256(to_json(struct_pack(address := address, attributes := attributes, business_id := business_id,
                categories := categories, city := city, corrupt_record := corrupt_record, hours := hours,
                is_open := is_open, latitude := latitude, longitude := longitude, name := name,
                postal_code := postal_code, review_count := review_count, stars := stars, state := state)))
               AS _record_checksum
    FROM business_feed f
),
brz_member AS (
    SELECT f.*, landing_file AS _source_file,
           sha256(to_json(struct_pack(average_stars := average_stars, cool := cool, corrupt_record := corrupt_record,
                elite := elite, fans := fans, friends := friends, funny := funny, member_since := member_since,
                name := name, review_count := review_count, useful := useful, user_id := user_id)))
               AS _record_checksum
    FROM member_feed f
),
-- client_lang arrives partway through the history: files landed before its first value lack it.
lang_since AS (
    SELECT min(landed_at) FILTER (WHERE client_lang IS NOT NULL) AS since FROM review_feed
),
brz_review AS (
    SELECT f.*, landing_file AS _source_file,
           CASE WHEN l.since IS NOT NULL AND f.landed_at >= l.since THEN
               sha256(to_json(struct_pack(business_id := business_id, client_lang := client_lang, cool := cool,
                    corrupt_record := corrupt_record, date := date, funny := funny, review_id := review_id,
                    stars := stars, text := text, useful := useful, user_id := user_id)))
           ELSE
               sha256(to_json(struct_pack(business_id := business_id, cool := cool,
                    corrupt_record := corrupt_record, date := date, funny := funny, review_id := review_id,
                    stars := stars, text := text, useful := useful, user_id := user_id)))
           END AS _record_checksum
    FROM review_feed f, lang_since l
),
brz_tip AS (
    SELECT f.*, landing_file AS _source_file,
           sha256(to_json(struct_pack(business_id := business_id, compliment_count := compliment_count,
                corrupt_record := corrupt_record, date := date, text := text, user_id := user_id)))
               AS _record_checksum
    FROM tip_feed f
),
brz_checkin AS (
    SELECT f.*, landing_file AS _source_file,
           sha256(to_json(struct_pack(business_id := business_id, corrupt_record := corrupt_record, date := date)))
               AS _record_checksum
    FROM checkin_feed f
),
-- Silver entities: one row per key, smallest (checksum, source file) wins.
slv_business AS (
    SELECT business_id,
           trim(name) AS name, trim(address) AS address,
           array_to_string(list_transform(string_split(lower(trim(city)), ' '),
                                          lambda w: upper(w[1]) || w[2:]), ' ') AS city,
           upper(trim(state)) AS state, trim(postal_code) AS postal_code,
           latitude, longitude, stars, review_count, is_open = 1 AS is_open,
           regexp_split_to_array(categories, ',\s*') AS categories,
           attributes, hours, _source_file, _record_checksum
    FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY _record_checksum, _source_file) AS rn
          FROM brz_business WHERE business_id IS NOT NULL)
    WHERE rn = 1
),
slv_member AS (
    SELECT user_id, trim(name) AS name,
           try_strptime(member_since, '%Y-%m-%d %H:%M:%S') AS member_since,
           review_count, useful, funny, cool, fans, average_stars,
           CASE WHEN elite IS NULL OR trim(elite) = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(elite, ',\s*') END AS elite,
           CASE WHEN friends IS NULL OR trim(friends) = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(friends, ',\s*') END AS friends,
           _source_file, _record_checksum
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _record_checksum, _source_file) AS rn
          FROM brz_member WHERE user_id IS NOT NULL)
    WHERE rn = 1
),
review_typed AS (
    SELECT r.review_id, r.user_id, r.business_id, r.stars, trim(r.text) AS review_text,
           try_strptime(r.date, '%Y-%m-%d %H:%M:%S') AS review_ts, r.useful, r.funny, r.cool,
           r._source_file, r._record_checksum,
           r.business_id IN (SELECT business_id FROM slv_business) AS business_exists,
           r.user_id IN (SELECT user_id FROM slv_member) AS user_in_sample,
           sha256(coalesce(r.user_id, '') || '||' || coalesce(r.business_id, '') || '||'
                  || coalesce(lower(trim(trim(r.text))), '')) AS logical_hash,
           CASE WHEN r.review_id IS NOT NULL THEN row_number() OVER (
               PARTITION BY r.review_id ORDER BY r._record_checksum, r._source_file) END AS dup_rank
    FROM brz_review r
),
review_flagged AS (
    SELECT *, coalesce(business_exists, false) AS b_ok, coalesce(user_in_sample, false) AS u_ok,
           count(*) OVER (PARTITION BY logical_hash) AS logical_group_size,
           CASE WHEN review_id IS NULL THEN 'REVIEW_ID_NULL'
                WHEN business_id IS NULL THEN 'BUSINESS_ID_NULL'
                WHEN NOT coalesce(business_exists, false) THEN 'BUSINESS_NOT_FOUND'
                WHEN stars IS NULL OR isnan(stars) THEN 'STARS_NULL_OR_INVALID'
                WHEN stars < 1 OR stars > 5 THEN 'STARS_OUT_OF_RANGE'
                WHEN review_ts IS NULL THEN 'INVALID_REVIEW_DATE'
                WHEN dup_rank > 1 THEN 'DUPLICATE_REVIEW_ID'
           END AS reject_reason
    FROM review_typed
),
slv_review AS (
    SELECT review_id, user_id, business_id, stars, review_text, review_ts, useful, funny, cool,
           b_ok AS business_exists, u_ok AS user_in_sample, logical_hash, logical_group_size,
           logical_group_size > 1 AS is_logical_duplicate, _source_file, _record_checksum
    FROM review_flagged WHERE reject_reason IS NULL
),
-- Features.
narrow AS (
    SELECT r.*, epoch(review_ts)::BIGINT AS review_epoch, review_ts::DATE AS review_date,
           lower(regexp_replace(trim(review_text), '\s+', ' ', 'g')) AS norm_text
    FROM slv_review r
),
velocity AS (
    SELECT review_id,
           CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id ORDER BY review_epoch
                RANGE BETWEEN 1800 PRECEDING AND CURRENT ROW) END AS user_reviews_30m,
           CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id ORDER BY review_epoch
                RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) END AS user_reviews_1h,
           CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id ORDER BY review_epoch
                RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW) END AS user_reviews_24h,
           CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id) END AS user_review_count,
           CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id, business_id) END
               AS user_business_review_count
    FROM narrow
),
texts AS (
    SELECT sha256(norm_text) AS normalized_text_hash, count(*) AS text_repeat_count,
           count(DISTINCT user_id) AS distinct_authors, any_value(length(norm_text))::INTEGER AS text_length
    FROM narrow WHERE norm_text IS NOT NULL AND length(norm_text) > 0
    GROUP BY 1
),
daily AS (
    SELECT business_id, review_date, count(*) AS business_reviews_day FROM narrow GROUP BY 1, 2
),
spikes AS (
    SELECT d.*, avg(business_reviews_day) OVER (PARTITION BY business_id) AS business_avg_daily_reviews,
           stddev_pop(business_reviews_day) OVER (PARTITION BY business_id) AS business_std_daily_reviews
    FROM daily d
),
features AS (
    SELECT n.review_id, n.user_id, n.business_id, n.stars, n.review_text, n.review_ts, n.useful, n.funny, n.cool,
           m.member_since, b.stars AS business_stars, abs(n.stars - b.stars) AS rating_deviation,
           n.review_date, hour(n.review_ts)::INTEGER AS review_hour,
           (dayofweek(n.review_ts) + 1)::INTEGER AS review_day_of_week,
           date_diff('day', m.member_since::DATE, n.review_date)::INTEGER AS account_age_days,
           length(n.norm_text)::INTEGER AS text_length,
           CASE WHEN length(n.norm_text) > 0 THEN sha256(n.norm_text) END AS normalized_text_hash,
           v.user_reviews_30m, v.user_reviews_1h, v.user_reviews_24h, v.user_review_count,
           v.user_business_review_count,
           v.user_business_review_count::DOUBLE / v.user_review_count AS user_business_concentration,
           coalesce(t.text_repeat_count, 0) AS text_repeat_count,
           s.business_reviews_day, s.business_avg_daily_reviews, s.business_std_daily_reviews,
           s.business_reviews_day / s.business_avg_daily_reviews AS business_spike_ratio,
           CASE WHEN s.business_std_daily_reviews <> 0 THEN (s.business_reviews_day - s.business_avg_daily_reviews)
                / s.business_std_daily_reviews END AS business_day_zscore,
           (SELECT feature_execution_id FROM params) AS feature_execution_id
    FROM narrow n
    LEFT JOIN slv_member m ON n.user_id = m.user_id
    LEFT JOIN slv_business b ON n.business_id = b.business_id
    LEFT JOIN velocity v ON n.review_id = v.review_id
    LEFT JOIN texts t ON CASE WHEN length(n.norm_text) > 0 THEN sha256(n.norm_text) END = t.normalized_text_hash
    LEFT JOIN spikes s ON n.business_id = s.business_id AND n.review_date = s.review_date
),
-- Stock rule parameters, as resolved from the catalog.
rule_versions AS (
    SELECT * FROM (VALUES
        ('R001', 'R001-v1.0', 0.20), ('R002', 'R002-v1.0', 0.15), ('R003', 'R003-v1.0', 0.20),
        ('R004', 'R004-v1.0', 0.15), ('R005', 'R005-v1.0', 0.15), ('R006', 'R006-v1.0', 0.15)
    ) t(rule_id, rule_version_id, weight_text)
),
outcomes AS (
    SELECT f.review_id, v.rule_id, v.rule_version_id, v.weight_text::DOUBLE AS weight,
           CASE v.rule_id
               WHEN 'R001' THEN f.user_reviews_30m IS NOT NULL
               WHEN 'R002' THEN f.rating_deviation IS NOT NULL AND f.business_stars IS NOT NULL
               WHEN 'R003' THEN f.text_length IS NOT NULL AND f.text_repeat_count IS NOT NULL
               WHEN 'R004' THEN f.account_age_days IS NOT NULL AND f.user_review_count IS NOT NULL
                                AND f.member_since IS NOT NULL
               WHEN 'R005' THEN f.user_business_review_count IS NOT NULL AND f.user_business_concentration IS NOT NULL
               WHEN 'R006' THEN f.business_reviews_day IS NOT NULL AND f.business_spike_ratio IS NOT NULL
                                AND f.business_avg_daily_reviews IS NOT NULL
           END AS evaluable,
           coalesce(CASE v.rule_id
               WHEN 'R001' THEN f.user_reviews_30m >= 8
               WHEN 'R002' THEN f.rating_deviation >= 3
               WHEN 'R003' THEN f.text_length >= 40 AND f.text_repeat_count >= 3
               WHEN 'R004' THEN f.account_age_days BETWEEN 0 AND 30 AND f.user_review_count >= 5
               WHEN 'R005' THEN f.user_business_review_count >= 3 AND f.user_business_concentration >= 0.8
               WHEN 'R006' THEN f.business_reviews_day >= 10 AND f.business_spike_ratio >= 3
           END, false) AS fired
    FROM features f CROSS JOIN rule_versions v
),
evaluations AS (
    SELECT review_id, rule_id, rule_version_id,
           CASE WHEN NOT evaluable THEN 'NOT_EVALUABLE' WHEN fired THEN 'SIGNAL' ELSE 'NO_SIGNAL' END
               AS evaluation_result,
           CASE WHEN evaluable AND fired THEN weight ELSE 0.0 END AS risk_score
    FROM outcomes
),
risk_base AS (
    SELECT review_id, count(*) AS rule_count,
           count(*) FILTER (WHERE evaluation_result = 'SIGNAL')::INTEGER AS signal_count,
           count(*) FILTER (WHERE evaluation_result = 'NO_SIGNAL')::INTEGER AS no_signal_count,
           count(*) FILTER (WHERE evaluation_result = 'NOT_EVALUABLE')::INTEGER AS not_evaluable_count,
           coalesce(list_sort(list(rule_id) FILTER (WHERE evaluation_result = 'SIGNAL')), []) AS signal_rules,
           coalesce(list_sort(list(rule_version_id) FILTER (WHERE evaluation_result = 'SIGNAL')), [])
               AS signal_rule_versions,
           coalesce(list_sort(list(rule_id) FILTER (WHERE evaluation_result = 'NOT_EVALUABLE')), [])
               AS not_evaluable_rules,
           round(sum(risk_score), 4) AS weighted_risk_score
    FROM evaluations GROUP BY review_id
),
risk AS (
    SELECT f.review_id, f.user_id, f.business_id, (SELECT evaluation_run_id FROM params) AS evaluation_run_id,
           f.review_ts, f.stars, b.rule_count, b.rule_count - b.not_evaluable_count AS evaluable_rule_count,
           b.signal_count, b.no_signal_count, b.not_evaluable_count, b.signal_rules, b.signal_rule_versions,
           b.not_evaluable_rules, b.weighted_risk_score,
           round(100.0 * (b.rule_count - b.not_evaluable_count) / b.rule_count, 2) AS evaluation_coverage_pct,
           b.not_evaluable_count > 0 AS has_incomplete_evaluation,
           CASE WHEN b.weighted_risk_score >= 0.60 THEN 'HIGH' WHEN b.weighted_risk_score >= 0.35 THEN 'MEDIUM'
                WHEN b.weighted_risk_score >= 0.15 THEN 'LOW' ELSE 'NONE' END AS signal_level,
           b.signal_count >= 2 OR b.weighted_risk_score >= 0.35 AS requires_investigation,
           CASE WHEN b.signal_count >= 3 OR b.weighted_risk_score >= 0.60 THEN 'P1'
                WHEN b.signal_count >= 2 OR b.weighted_risk_score >= 0.35 THEN 'P2'
                WHEN b.signal_count >= 1 THEN 'P3' ELSE 'NONE' END AS investigation_priority,
           CASE WHEN b.signal_count >= 2 OR b.weighted_risk_score >= 0.35 THEN 'POTENTIALLY_SUSPICIOUS'
                WHEN b.signal_count >= 1 THEN 'SIGNAL_DETECTED' ELSE 'NO_RELEVANT_SIGNAL' END AS risk_classification
    FROM features f JOIN risk_base b ON f.review_id = b.review_id
),
mart AS (
    SELECT k.review_id, k.user_id, k.business_id, sha256(k.business_id) AS business_key, sha256(k.user_id) AS user_key,
           b.name AS business_name, b.city, b.state, r.review_text, k.stars, k.review_ts::DATE AS review_date,
           k.weighted_risk_score, k.signal_count, k.signal_level, k.investigation_priority, k.risk_classification,
           k.requires_investigation, k.has_incomplete_evaluation,
           array_to_string(k.signal_rules, ', ') AS signal_rules_text,
           array_to_string(k.not_evaluable_rules, ', ') AS not_evaluable_rules_text
    FROM risk k
    LEFT JOIN slv_business b ON k.business_id = b.business_id
    LEFT JOIN slv_review r ON k.review_id = r.review_id
),
-- Business KPIs and the two watchlist rankings.
kpi AS (
    SELECT business_id, any_value(business_name) AS business_name, count(*) AS reviews,
           count(*) FILTER (WHERE signal_count >= 1) AS reviews_with_signal,
           count(*) FILTER (WHERE requires_investigation) AS reviews_to_investigate,
           round(avg(weighted_risk_score::DECIMAL(18,4)), 4)::DOUBLE AS mean_risk_score,
           round(100.0 * count(*) FILTER (WHERE signal_count >= 1) / count(*), 2) AS signal_rate_pct
    FROM mart GROUP BY business_id
),
top_cases_list AS (
    SELECT business_id FROM kpi
    ORDER BY reviews_to_investigate DESC, mean_risk_score DESC NULLS LAST, business_id LIMIT 50
),
top_rate_list AS (
    SELECT business_id FROM kpi WHERE reviews >= 50
    ORDER BY signal_rate_pct DESC NULLS LAST, reviews_with_signal DESC, business_id LIMIT 50
),
watched AS (
    SELECT business_id FROM top_cases_list UNION SELECT business_id FROM top_rate_list
),
yearly AS (
    SELECT w.business_id, y.year::INTEGER AS year, coalesce(c.reviews, 0) AS reviews,
           coalesce(c.reviews_with_signal, 0) AS reviews_with_signal,
           round(100.0 * coalesce(c.reviews_with_signal, 0) / nullif(coalesce(c.reviews, 0), 0), 2) AS signal_rate_pct
    FROM watched w
    CROSS JOIN (SELECT unnest(range(min(year(review_date)), max(year(review_date)) + 1)) AS year FROM mart) y
    LEFT JOIN (SELECT business_id, year(review_date) AS year, count(*) AS reviews,
                      count(*) FILTER (WHERE signal_count >= 1) AS reviews_with_signal
               FROM mart GROUP BY 1, 2) c ON c.business_id = w.business_id AND c.year = y.year
),
-- Violations found in the quality-rule catalog.
dq_audit AS (
SELECT DISTINCT rule_id, violation FROM (
    SELECT rule_id, 'REPEATED_ID' AS violation FROM dq_rule_catalog GROUP BY rule_id HAVING count(*) > 1
    UNION ALL
    SELECT e.id, 'MISSING_ID' FROM (
        SELECT 'DQ-BR-' || lpad(i::VARCHAR, 3, '0') AS id FROM range(1, 23) t(i)
        UNION ALL SELECT 'DQ-SL-' || lpad(i::VARCHAR, 3, '0') FROM range(1, 23) t(i)) e
    WHERE e.id NOT IN (SELECT rule_id FROM dq_rule_catalog)
    UNION ALL
    SELECT rule_id, 'EXTRA_ID' FROM dq_rule_catalog
    WHERE NOT regexp_full_match(rule_id, 'DQ-(BR|SL)-0(0[1-9]|1[0-9]|2[0-2])')
    UNION ALL
    SELECT rule_id, 'WRONG_LAYER' FROM dq_rule_catalog
    WHERE (rule_id LIKE 'DQ-BR%' AND layer IS DISTINCT FROM 'bronze') OR (rule_id LIKE 'DQ-SL%' AND layer IS DISTINCT FROM 'silver')
    UNION ALL
    SELECT rule_id, 'UNKNOWN_DIMENSION' FROM dq_rule_catalog
    WHERE coalesce(dimension NOT IN ('completeness', 'uniqueness', 'validity', 'consistency', 'integrity', 'timeliness'), true)
    UNION ALL
    SELECT rule_id, 'UNKNOWN_RULE_TYPE' FROM dq_rule_catalog
    WHERE coalesce(rule_type NOT IN ('not_empty', 'not_null', 'unique', 'condition', 'referential', 'lineage'), true)
    UNION ALL
    SELECT rule_id, 'UNKNOWN_SEVERITY' FROM dq_rule_catalog WHERE coalesce(severity NOT IN ('high', 'medium', 'low'), true)
    UNION ALL
    SELECT rule_id, 'THRESHOLD_INVALID' FROM dq_rule_catalog
    WHERE threshold_pct IS NULL OR threshold_pct < 0 OR threshold_pct > 100
    UNION ALL
    SELECT rule_id, 'BLANK_PREDICATE' FROM dq_rule_catalog
    WHERE coalesce(rule_type NOT IN ('not_empty', 'unique'), true) AND (predicate IS NULL OR trim(predicate, E' \t\n\r') = '')
    UNION ALL
    SELECT rule_id, 'UNIQUE_WITHOUT_COLUMN' FROM dq_rule_catalog
    WHERE rule_type = 'unique' AND (column_name IS NULL OR trim(column_name, E' \t\n\r') = '')
)
),
-- Each run linked to the last quality execution of each layer at or before its start.
quality_links AS (
SELECT g.evaluation_run_id, g.layer, g.started_at,
       coalesce(b.execution_id, l.execution_id) AS execution_id,
       CASE WHEN b.execution_id IS NOT NULL OR b.executed_at IS NOT NULL THEN b.executed_at ELSE l.executed_at END AS executed_at,
       CASE WHEN l.layer IS NULL THEN NULL ELSE b.layer IS NOT NULL END AS linked
FROM (SELECT r.evaluation_run_id, r.started_at, y.layer
      FROM (SELECT evaluation_run_id, min(started_at) AS started_at FROM run_ledger GROUP BY evaluation_run_id) r
      CROSS JOIN (VALUES ('bronze'), ('silver')) y(layer)) g
LEFT JOIN (SELECT g2.evaluation_run_id, e.layer,
                  arg_max(e.execution_id, (e.executed_at, e.execution_id)) AS execution_id, max(e.executed_at) AS executed_at
           FROM (SELECT evaluation_run_id, min(started_at) AS started_at FROM run_ledger GROUP BY evaluation_run_id) g2
           JOIN (SELECT layer, execution_id, min(executed_at) AS executed_at FROM dq_history GROUP BY ALL) e
             ON e.executed_at <= g2.started_at
           GROUP BY ALL) b ON b.evaluation_run_id = g.evaluation_run_id AND b.layer = g.layer
LEFT JOIN (SELECT layer, arg_max(execution_id, (executed_at, execution_id)) AS execution_id, max(executed_at) AS executed_at
           FROM (SELECT layer, execution_id, min(executed_at) AS executed_at FROM dq_history GROUP BY ALL)
           GROUP BY layer) l ON l.layer = g.layer
),
-- The last decision on each review.
final_outcome AS (
    SELECT review_id, arg_max(upper(trim(outcome)), (decided_at, decision_id)) AS outcome, max(decided_at) AS decided_at
    FROM case_outcomes
    WHERE review_id IS NOT NULL AND decided_at IS NOT NULL AND upper(trim(outcome)) IN ('CONFIRMED', 'DISMISSED')
    GROUP BY review_id
)
