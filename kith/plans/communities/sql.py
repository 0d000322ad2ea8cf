"""Label propagation in DuckDB SQL, with its ten iterations unrolled into CTEs."""

from kith.sql import FRIENDS_CTE, LINKS_CTE

_VOTE_CTES = ",".join(f"""
labels_{step + 1} AS (
  SELECT v.user_id, community_id FROM voters v JOIN labels_{step} l ON l.user_id = v.friend_id
  GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY v.user_id ORDER BY count(*) DESC, community_id) = 1
)""" for step in range(10))

LABEL_COMMUNITIES = f"""
WITH {LINKS_CTE}, {FRIENDS_CTE},
voters AS (FROM friends UNION ALL SELECT user_id, user_id FROM sizes),
labels_0 AS (SELECT user_id, user_id AS community_id FROM sizes), {_VOTE_CTES}
SELECT *, count(*) OVER (PARTITION BY community_id) AS community_size FROM labels_10
"""
