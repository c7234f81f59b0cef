SELECT sha256(v.rule_version_id) AS rule_key, v.rule_version_id, v.rule_id, r.rule_name, r.rule_type, v.version,
       v.status, v.threshold, v.weight, r.active_flag, v.valid_from
FROM risk_rule_versions v JOIN risk_rules r ON v.rule_id = r.rule_id
