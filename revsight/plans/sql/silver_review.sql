SELECT review_id, user_id, business_id, stars, review_text, review_ts, useful, funny, cool, business_exists,
       user_in_sample, logical_hash, logical_group_size, is_logical_duplicate, _source_file, 'brz-2022-03-22-a' AS _bronze_execution_id, _record_checksum AS _bronze_record_checksum,
       'slv-2022-03-22-a' AS _silver_execution_id, TIMESTAMP '2022-03-22 02:00:00' AS _silver_processed_at,
       'silver' AS _layer
FROM slv_review
