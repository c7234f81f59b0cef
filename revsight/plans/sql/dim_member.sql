SELECT sha256(a.user_id) AS user_key, a.user_id, m.name, m.member_since, m.review_count, m.fans, m.average_stars,
       m.member_since IS NOT NULL AS profile_available
FROM (SELECT DISTINCT user_id FROM slv_review WHERE user_id IS NOT NULL) a
LEFT JOIN slv_member m ON a.user_id = m.user_id
