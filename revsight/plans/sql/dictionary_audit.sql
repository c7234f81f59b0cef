SELECT physical_name, issue, detail FROM (
    SELECT physical_name, 'NO_OWNER' AS issue, NULL::VARCHAR AS detail FROM data_dictionary
    WHERE owner IS NULL OR regexp_replace(owner, '\s', '', 'g') = ''
    UNION
    SELECT physical_name, 'NO_SENSITIVITY', NULL FROM data_dictionary
    WHERE sensitivity IS NULL OR regexp_replace(sensitivity, '\s', '', 'g') = ''
    UNION
    SELECT physical_name, 'NO_RETENTION', NULL FROM data_dictionary
    WHERE retention IS NULL OR regexp_replace(retention, '\s', '', 'g') = ''
    UNION
    SELECT DISTINCT physical_name, 'UNKNOWN_RULE', id FROM (
        SELECT physical_name, unnest(regexp_extract_all(coalesce(quality_rules, ''), 'DQ-(?:[A-Z]{2}-)?[0-9]{3}')) AS id
        FROM data_dictionary)
    WHERE id NOT IN (SELECT rule_id FROM dq_rule_catalog)
)
