"""DuckDB reference SQL for each streaming job's stored output after all input is processed."""

from kith.sql import (
    AGE_EXPR,
    MUTUAL_FRIENDS_CTE,
    VALID_EVENTS_CTE,
    CURRENT_LINKS_CTE,
    CURRENT_PROFILES_CTE,
    FRIENDS_CTE,
    LINKS_CTE,
    PEOPLE_CTE,
    TAB_LINES_CTE,
    build_mutual_friends_cte,
)

STREAM_ADJACENCY_INGEST = f"""
WITH {TAB_LINES_CTE}
SELECT *, count(*) AS times_listed FROM listings WHERE user_id != friend_id GROUP BY ALL
"""

STREAM_LINK_ACTIVITY = f"""
WITH {VALID_EVENTS_CTE}
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
       count(*) FILTER (kind = 'add') AS adds, count(*) FILTER (kind = 'remove') AS removes,
       count(DISTINCT user_id) AS active_users,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_events
FROM counted GROUP BY 1
"""

STREAM_TRENDING_USERS = f"""
WITH {VALID_EVENTS_CTE}, {PEOPLE_CTE},
daily AS (
  SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, friend_id,
         count(DISTINCT user_id) AS adders
  FROM adds GROUP BY 1, 2
)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY adders DESC, friend_id))::INT
         AS position,
       friend_id, adders, label
FROM daily LEFT JOIN people ON user_id = friend_id QUALIFY position <= 10
"""

STREAM_FRIEND_COUNTS = f"""
WITH {CURRENT_LINKS_CTE}, links AS (FROM current_links), {FRIENDS_CTE},
everybody AS (
  SELECT unnest([user_id, friend_id]) AS id FROM friend_links WHERE user_id != friend_id
  UNION SELECT unnest([user_id, friend_id]) FROM counted
)
SELECT id AS user_id, (SELECT count(*) FROM links l WHERE l.user_id = id) AS lists,
       (SELECT count(*) FROM links l WHERE l.friend_id = id) AS listed_by,
       (SELECT count(*) FROM friends f WHERE f.user_id = id) AS friends
FROM everybody
"""

STREAM_AVG_FRIEND_AGE = f"""
WITH {CURRENT_LINKS_CTE}, {CURRENT_PROFILES_CTE}
SELECT l.user_id, count(*) AS aged_friends, (sum({AGE_EXPR}) // count(*))::BIGINT AS avg_friend_age
FROM current_links l JOIN current_profiles p ON p.user_id = l.friend_id
WHERE dob IS NOT NULL GROUP BY 1
"""

STREAM_TOP_MUTUAL_PAIRS = f"""
WITH {CURRENT_LINKS_CTE}, links AS (FROM current_links), {MUTUAL_FRIENDS_CTE}
SELECT (row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b))::INT AS position,
       user_a, user_b, mutual_count
FROM pair_counts QUALIFY position <= 10
"""

STREAM_MUTUAL_PROFILES = f"""
WITH {LINKS_CTE}, {PEOPLE_CTE},
asked AS (
  SELECT DISTINCT request_id, nullif(viewer_id, viewed_id) AS user_a, viewed_id AS user_b
  FROM pair_requests
), {build_mutual_friends_cte("known", "asked", "links")},
labelled AS (
  SELECT request_id, list(coalesce(label, 'null') ORDER BY mutual_id) AS labels
  FROM known LEFT JOIN people ON user_id = mutual_id GROUP BY 1
)
SELECT request_id, coalesce(len(labels), 0) AS mutual_count,
       concat('[', array_to_string(labels[1:3], ','), ']') AS preview
FROM asked LEFT JOIN labelled USING (request_id)
"""

STREAM_CONFIRMED_ADDS = f"""
WITH {VALID_EVENTS_CTE}
SELECT a.event_id, a.user_id, a.friend_id, r.event_id AS reply_event_id, r.event_time AS replied_at
FROM adds a LEFT JOIN adds r ON r.user_id = a.friend_id AND r.friend_id = a.user_id
 AND r.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY r.event_time, r.event_id) = 1
"""

STREAM_ADD_BURSTS = f"""
WITH {VALID_EVENTS_CTE},
marked AS (
  SELECT *, event_time > lag(event_time) OVER in_order + INTERVAL 300 SECOND AS breaks
  FROM adds WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
numbered AS (
  SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY user_id ORDER BY event_time) AS run
  FROM marked
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS adds,
       count(DISTINCT friend_id) AS targets
FROM numbered GROUP BY user_id, run HAVING targets >= 20
"""
