"""DuckDB reference SQL for the non-iterative graph structure queries."""

from kith.sql import TRIANGLES_CTE, FRIENDS_CTE, LINKS_CTE

LOCAL_CLUSTERING = f"""
WITH {LINKS_CTE}, {TRIANGLES_CTE}
SELECT user_id, friend_count, count(mutual_id) AS triangles,
       if(friend_count = 1, 0, triangles / (friend_count * (friend_count - 1) / 2)) AS clustering
FROM sizes LEFT JOIN corners ON mutual_id = user_id GROUP BY 1, 2
"""

GRAPH_SUMMARY = f"""
WITH {LINKS_CTE}, {TRIANGLES_CTE},
totals AS (
  SELECT (SELECT count(*) FROM (SELECT user_id FROM links UNION SELECT friend_id FROM links))
           AS users,
         (SELECT count(*) FROM links) AS links,
         (SELECT count(*) FROM pairs) AS friendships,
         (SELECT coalesce(max(friend_count), 0) FROM sizes) AS max_friends,
         (SELECT count(*) // 3 FROM corners) AS triangles,
         (SELECT sum(friend_count * (friend_count - 1) / 2) FROM sizes) AS wedges,
         (SELECT covar_pop(a.friend_count, b.friend_count) / nullif(var_pop(a.friend_count), 0)
          FROM friends f JOIN sizes a USING (user_id) JOIN sizes b ON b.user_id = f.friend_id)
           AS assortativity
)
SELECT users, links, friendships, 2 * friendships / nullif(links, 0) AS reciprocity, max_friends,
       triangles, 3 * triangles / nullif(wedges, 0) AS transitivity, assortativity
FROM totals
"""

DEGREE_DISTRIBUTION = f"""
WITH {LINKS_CTE}, {FRIENDS_CTE},
everybody AS (
  SELECT user_id FROM user_profiles UNION SELECT unnest([user_id, friend_id]) FROM links
),
marks AS (
  SELECT user_id, unnest(['lists', 'listed_by', 'friends']) AS measure, 0 AS n FROM everybody
  UNION ALL SELECT user_id, 'lists', 1 FROM links
  UNION ALL SELECT friend_id, 'listed_by', 1 FROM links
  UNION ALL SELECT user_id, 'friends', 1 FROM friends
)
SELECT measure, degree, count(*) AS users,
       sum(count(*)) OVER (PARTITION BY measure ORDER BY degree DESC)
         / (SELECT count(*) FROM everybody) AS share_at_least
FROM (SELECT measure, sum(n)::BIGINT AS degree FROM marks GROUP BY user_id, measure) GROUP BY 1, 2
"""

TRIADIC_CLOSURE_BY_MONTH = """
WITH timed AS (
  SELECT user_id, friend_id, min(linked_at) AS since
  FROM friend_links WHERE user_id != friend_id AND linked_at IS NOT NULL GROUP BY 1, 2
),
friends AS (
  SELECT l.user_id, l.friend_id, greatest(l.since, r.since) AS began
  FROM timed l JOIN timed r ON r.user_id = l.friend_id AND r.friend_id = l.user_id
),
closers AS (
  SELECT DISTINCT f.user_id, f.friend_id, true AS closes
  FROM friends f JOIN friends a ON a.user_id = f.user_id AND a.began < f.began
  JOIN friends b ON b.user_id = f.friend_id AND b.friend_id = a.friend_id AND b.began < f.began
)
SELECT date_trunc('month', make_timestamp(epoch_us(began)))::DATE AS month_start,
       count(*) AS new_friendships, count(closes) AS closing,
       closing / new_friendships AS closing_share,
       (sum(count(*)) OVER (ORDER BY month_start))::BIGINT AS total_friendships
FROM friends LEFT JOIN closers USING (user_id, friend_id) WHERE user_id < friend_id GROUP BY 1
"""
