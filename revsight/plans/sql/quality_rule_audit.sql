SELECT rule_id, violation FROM dq_audit
