SELECT r.business_id, count(DISTINCT r.user_id) AS reviewers,
       coalesce(any_value(p.pairs), 0) AS friend_pairs,
       count(DISTINCT r.user_id) FILTER (list_contains(p.people, r.user_id)) AS connected_reviewers,
       avg(r.stars) FILTER (list_contains(p.people, r.user_id)) AS connected_stars,
       avg(r.stars) FILTER (NOT coalesce(list_contains(p.people, r.user_id), false)) AS other_stars
FROM slv_review r
LEFT JOIN (
  SELECT business_id, count(DISTINCT (a, b)) AS pairs, list_distinct(flatten(list([a, b]))) AS people
  FROM (
    SELECT x.business_id, least(x.user_id, y.user_id) AS a, greatest(x.user_id, y.user_id) AS b
    FROM slv_review x
    JOIN (SELECT user_id, unnest(friends) AS friend FROM slv_member) f ON f.user_id = x.user_id
    JOIN slv_review y ON y.user_id = f.friend AND y.business_id = x.business_id AND y.user_id <> x.user_id)
  GROUP BY business_id) p ON p.business_id = r.business_id
WHERE r.user_id IS NOT NULL
GROUP BY r.business_id
