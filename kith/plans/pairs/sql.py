"""Equivalent DuckDB SQL queries for the pair jobs."""

from kith.sql import (
    MUTUAL_FRIENDS_CTE,
    TRIANGLES_CTE,
    VALID_EVENTS_CTE,
    FRIENDS_CTE,
    LINKS_CTE,
    PEOPLE_CTE,
    build_mutual_friends_cte,
)

_REQUESTED_PAIRS_CTE = """
asked AS (
  SELECT least(viewer_id, viewed_id) AS user_a, greatest(viewer_id, viewed_id) AS user_b,
         count(DISTINCT request_id) AS requests, bool_or(f.user_id IS NOT NULL) AS are_friends
  FROM pair_requests LEFT JOIN friends f ON f.user_id = viewer_id AND f.friend_id = viewed_id
  WHERE viewer_id != viewed_id GROUP BY 1, 2
)"""

MUTUAL_FRIEND_ROWS = f"""
WITH {LINKS_CTE}, {MUTUAL_FRIENDS_CTE}, {PEOPLE_CTE}
SELECT common.*, label FROM common LEFT JOIN people ON user_id = mutual_id
"""

PAIR_WEDGE_COUNTS = f"""
WITH {LINKS_CTE}
SELECT least(l.user_id, l.friend_id) AS user_a, greatest(l.user_id, l.friend_id) AS user_b,
       count(*) AS wedges, count(DISTINCT other.friend_id) AS candidates,
       wedges - candidates AS repeated_candidates
FROM links l JOIN links other ON other.user_id = l.user_id AND other.friend_id != l.friend_id
GROUP BY 1, 2
"""

CLOSEST_FRIENDS = f"""
WITH {LINKS_CTE}, {MUTUAL_FRIENDS_CTE}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, friend_id))::INT
         AS position,
       friend_id, mutual_count
FROM friends
JOIN pair_counts ON user_a = least(user_id, friend_id) AND user_b = greatest(user_id, friend_id)
QUALIFY position <= 10
"""

TIE_STRENGTH = f"""
WITH {LINKS_CTE}, {TRIANGLES_CTE}
SELECT user_a, user_b, count(mutual_id) AS shared_friends,
       shared_friends / nullif(a.friend_count + b.friend_count - 2 - shared_friends, 0) AS overlap,
       coalesce(sum(1 / ln(m.friend_count)), 0) AS adamic_adar,
       shared_friends = 0 AND a.friend_count > 1 AND b.friend_count > 1 AS is_local_bridge
FROM pairs LEFT JOIN corners USING (user_a, user_b) LEFT JOIN sizes m ON m.user_id = mutual_id
JOIN sizes a ON a.user_id = user_a JOIN sizes b ON b.user_id = user_b
GROUP BY user_a, user_b, a.friend_count, b.friend_count
"""

TOP_PAIRS_BY_CITY = f"""
WITH {LINKS_CTE}, {MUTUAL_FRIENDS_CTE}, {PEOPLE_CTE}
SELECT a.state, a.city,
       (row_number() OVER (
          PARTITION BY a.state, a.city ORDER BY mutual_count DESC, user_a, user_b
       ))::INT AS position,
       user_a, user_b, mutual_count
FROM pair_counts JOIN homes a ON a.user_id = user_a JOIN homes b ON b.user_id = user_b
WHERE a.state = b.state AND a.city = b.city
QUALIFY position <= 10
"""

MUTUAL_FRIEND_HOME_CITY = f"""
WITH {LINKS_CTE}, {MUTUAL_FRIENDS_CTE}, {PEOPLE_CTE}
SELECT user_a, user_b, (sum(count(*)) OVER pair)::BIGINT AS located, count(*) OVER pair AS places,
       state, city, count(*) AS residents
FROM common JOIN homes ON user_id = mutual_id
GROUP BY user_a, user_b, state, city
WINDOW pair AS (PARTITION BY user_a, user_b)
QUALIFY row_number() OVER (pair ORDER BY count(*) DESC, state, city) = 1
"""

REQUESTED_PAIR_MUTUALS = f"""
WITH {LINKS_CTE}, {FRIENDS_CTE}, {_REQUESTED_PAIRS_CTE}, {build_mutual_friends_cte("known", "asked", "links")}
SELECT asked.*, count(mutual_id) AS mutual_count,
       coalesce(string_agg(mutual_id::VARCHAR, ',' ORDER BY mutual_id), '') AS mutual
FROM asked LEFT JOIN known USING (user_a, user_b) GROUP BY ALL
"""

REQUESTED_PAIR_SEPARATION = f"""
WITH {LINKS_CTE}, {FRIENDS_CTE}, {_REQUESTED_PAIRS_CTE}, {build_mutual_friends_cte("between_them", "asked", "friends")},
walks AS (
  SELECT user_a, user_b, 1 AS separation FROM asked WHERE are_friends
  UNION ALL SELECT user_a, user_b, 2 FROM between_them
  UNION ALL
  SELECT user_a, user_b, 3
  FROM asked JOIN friends a ON a.user_id = user_a JOIN friends b ON b.user_id = user_b
  JOIN friends middle ON middle.user_id = a.friend_id AND middle.friend_id = b.friend_id
)
SELECT user_a, user_b, separation, count(separation) AS paths
FROM asked LEFT JOIN walks USING (user_a, user_b) GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY user_a, user_b ORDER BY separation) = 1
"""

MUTUAL_COUNT_AT_REQUEST = f"""
WITH {LINKS_CTE}, {VALID_EVENTS_CTE},
history AS (
  SELECT user_id, friend_id, event_time, event_id, kind FROM counted
  UNION ALL SELECT user_id, friend_id, '-infinity'::TIMESTAMPTZ, 0, 'add' FROM links
),
sides AS (
  SELECT DISTINCT *, unnest([viewer_id, viewed_id]) AS user_id
  FROM pair_requests WHERE viewer_id != viewed_id
),
listed_then AS (
  SELECT request_id, friend_id, friend_id IN (viewer_id, viewed_id) AS is_other
  FROM sides JOIN history USING (user_id) WHERE event_time <= requested_at
  QUALIFY kind = 'add' AND row_number() OVER (
    PARTITION BY request_id, user_id, friend_id ORDER BY event_time DESC, event_id DESC
  ) = 1
)
SELECT request_id, count(*) FILTER (is_other) = 2 AS were_friends,
       count(friend_id) - count(DISTINCT friend_id) AS mutual_count
FROM (SELECT DISTINCT request_id FROM pair_requests) LEFT JOIN listed_then USING (request_id)
GROUP BY 1
"""

FRIEND_SUGGESTIONS = f"""
WITH {LINKS_CTE}, {FRIENDS_CTE},
candidates AS (
  SELECT a.user_id, b.user_id AS friend_id, count(*) AS shared_friends
  FROM friends a JOIN friends b ON a.friend_id = b.friend_id AND a.user_id != b.user_id
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY shared_friends DESC, friend_id))::INT
         AS position,
       friend_id AS suggested_id, shared_friends
FROM candidates ANTI JOIN links USING (user_id, friend_id) QUALIFY position <= 10
"""

DUPLICATE_ACCOUNTS = f"""
WITH {LINKS_CTE}, {FRIENDS_CTE},
known AS (
  SELECT user_id, lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS family,
         dob, friend_id, friend_count
  FROM user_profiles JOIN friends USING (user_id) JOIN sizes USING (user_id)
  WHERE given != '' AND family != ''
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_friends,
       count(*) / (a.friend_count + b.friend_count - count(*)) AS overlap
FROM known a JOIN known b USING (given, family, dob, friend_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.friend_count, b.friend_count
"""
