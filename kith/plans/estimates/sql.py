"""DuckDB SQL equivalents of the jobs in this package that produce exact results."""

from kith.sql import FRIENDS_CTE, LINKS_CTE, PEOPLE_CTE

APPROX_SIMILAR_USERS = f"""
WITH {LINKS_CTE}, {FRIENDS_CTE}, sized AS (FROM friends JOIN sizes USING (user_id))
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_friends,
       count(*) / (max(a.friend_count + b.friend_count) - count(*)) AS similarity
FROM sized a JOIN sized b ON a.friend_id = b.friend_id AND a.user_id < b.user_id
GROUP BY 1, 2 HAVING shared_friends >= 2 AND similarity >= 0.5
"""

APPROX_FRIEND_AGE_QUANTILES = f"""
WITH {PEOPLE_CTE},
ranked AS (
  SELECT owner.state, friend.age, count(*) OVER (PARTITION BY owner.state) AS aged_links,
         row_number() OVER (PARTITION BY owner.state ORDER BY friend.age) AS place
  FROM friend_links l JOIN people owner USING (user_id)
  JOIN people friend ON friend.user_id = l.friend_id
  WHERE owner.state IS NOT NULL AND friend.dob IS NOT NULL
)
SELECT state, percentile, aged_links, age AS friend_age
FROM (SELECT *, unnest([10, 25, 50, 75, 90, 99]) AS percentile FROM ranked)
WHERE place = (percentile * aged_links + 99) // 100
"""
