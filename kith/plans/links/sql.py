"""DuckDB SQL equivalents of the link views."""

from kith.sql import FRIENDS_CTE, LINKS_CTE, PEOPLE_CTE

REVERSE_LINKS = """
WITH given AS (
  SELECT user_id, friend_id, count(*) AS copies
  FROM friend_links WHERE friend_id IS NOT NULL GROUP BY 1, 2
)
SELECT l.friend_id AS user_id, l.user_id AS listed_by, l.copies,
       r.copies IS NOT NULL AS is_returned, count(*) OVER (PARTITION BY l.friend_id) AS lister_count
FROM given l LEFT JOIN given r ON r.user_id = l.friend_id AND r.friend_id = l.user_id
"""

CANONICAL_PAIRS = """
SELECT user_a, user_b, count(*) FILTER (user_id = user_a) AS a_lists_b,
       count(*) FILTER (user_id != user_a) AS b_lists_a,
       CASE WHEN user_a = user_b THEN 'self' WHEN count(DISTINCT user_id) = 2 THEN 'both'
            ELSE 'one_way' END AS relation,
       min(linked_at) AS first_linked_at
FROM (
  SELECT *, least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
  FROM friend_links WHERE friend_id IS NOT NULL
)
GROUP BY 1, 2
"""

TAGGED_USER_RECORDS = f"""
WITH {PEOPLE_CTE}
SELECT friend_id AS user_key, 'friends' AS tag, user_id AS listed_by, NULL AS age, NULL AS address
FROM friend_links WHERE friend_id IS NOT NULL
UNION ALL SELECT user_id, 'age', NULL, age, NULL FROM people WHERE dob IS NOT NULL
UNION ALL SELECT user_id, 'address', NULL, NULL, address FROM people
"""

DANGLING_FRIEND_IDS = f"""
WITH {LINKS_CTE},
listed AS (
  SELECT l.friend_id, p.user_id IS NULL AS unknown, p.dob,
         count(p.dob) OVER (PARTITION BY l.user_id) AS known_ages
  FROM links l LEFT JOIN user_profiles p ON p.user_id = l.friend_id
)
SELECT friend_id, if(unknown, 'no_profile', 'no_dob') AS problem, count(*) AS listers,
       count(*) FILTER (known_ages = 0) AS listers_without_ages
FROM listed WHERE dob IS NULL GROUP BY 1, 2
"""

SYMMETRIC_ADJACENCY_EXPORT = f"""
WITH {LINKS_CTE}, {FRIENDS_CTE}
SELECT user_id, count(friend_id) AS friend_count,
       concat(user_id, chr(9), string_agg(friend_id::VARCHAR, ',' ORDER BY friend_id)) AS line
FROM (SELECT user_id FROM friend_links UNION SELECT user_id FROM user_profiles)
LEFT JOIN friends USING (user_id) GROUP BY 1
"""

PSEUDONYMOUS_RELEASE = f"""
WITH {LINKS_CTE},
everybody AS (
  SELECT user_id FROM links UNION SELECT friend_id FROM links
  UNION SELECT user_id FROM user_profiles
),
traits AS (
  SELECT user_id, state, city, (floor(year(dob) / 10) * 10)::INT AS decade
  FROM everybody LEFT JOIN user_profiles USING (user_id)
),
narrow AS (SELECT *, count(*) OVER (PARTITION BY state, city, decade) >= 10 AS whole FROM traits),
wide AS (SELECT *, count(*) OVER (PARTITION BY whole, state, decade) >= 10 AS shown FROM narrow)
SELECT user_id, row_number() OVER (ORDER BY sha256('demo:' || user_id)) - 1 AS release_id,
       if(shown, state, NULL) AS state, if(whole, city, NULL) AS city,
       if(shown, decade, NULL) AS birth_decade, coalesce(lists, 0) AS lists
FROM wide LEFT JOIN (SELECT user_id, count(*) AS lists FROM links GROUP BY 1) USING (user_id)
"""
