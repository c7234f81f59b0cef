SELECT user_id, CASE WHEN name IS NOT NULL THEN left(name, 1) || '****' END AS name_masked FROM slv_member
