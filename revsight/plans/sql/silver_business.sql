SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open,
       categories, attributes, hours, _source_file, 'brz-2022-03-22-a' AS _bronze_execution_id, _record_checksum AS _bronze_record_checksum,
       'slv-2022-03-22-a' AS _silver_execution_id, TIMESTAMP '2022-03-22 02:00:00' AS _silver_processed_at,
       'silver' AS _layer
FROM slv_business
