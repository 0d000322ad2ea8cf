"""DuckDB SQL reference queries for the maintenance jobs."""

from kith.sql import (
    ADDRESS_EXPR,
    MUTUAL_FRIENDS_CTE,
    CURRENT_LINKS_CTE,
    CURRENT_PROFILES_CTE,
    EXPORTED_LINKS_CTE,
    LINKS_CTE,
)

_ALL_PAIR_COUNTS_SQL = f"""{MUTUAL_FRIENDS_CTE}
SELECT user_a, user_b, coalesce(mutual_count, 0) AS n
FROM pairs LEFT JOIN pair_counts USING (user_a, user_b)"""

SYNC_LINKS_FROM_EXPORT = f"""
WITH {EXPORTED_LINKS_CTE},
stored AS (
  SELECT user_id, friend_id FROM friend_links
  WHERE user_id != friend_id AND user_id IN (SELECT user_id FROM tab_lines WHERE field_count <= 2)
)
SELECT *, 'insert' AS change_kind FROM (FROM links EXCEPT FROM stored)
UNION ALL SELECT *, 'delete' FROM (FROM stored EXCEPT FROM links)
"""

MERGE_LINK_EVENTS = f"WITH {CURRENT_LINKS_CTE} SELECT * FROM current_links"

UPSERT_PROFILES = f"WITH {CURRENT_PROFILES_CTE} SELECT * FROM current_profiles"

ADDRESS_HISTORY = f"""
WITH versions AS (
  SELECT user_id, updated_at AS valid_from, if(is_closed, NULL, {ADDRESS_EXPR}) AS address
  FROM profile_updates
  QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY update_id DESC) = 1
  UNION ALL SELECT user_id, NULL, {ADDRESS_EXPR} FROM user_profiles
),
moves AS (
  SELECT * FROM versions QUALIFY address IS DISTINCT FROM
    lag(address) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
),
runs AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST) AS valid_to
  FROM moves
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST))::INT AS period_no,
       address, valid_from, valid_to
FROM runs WHERE address IS NOT NULL
"""

REFRESH_MUTUAL_COUNTS = f"""
WITH {CURRENT_LINKS_CTE},
earlier AS (WITH {LINKS_CTE}, {_ALL_PAIR_COUNTS_SQL}),
later AS (WITH links AS (FROM current_links), {_ALL_PAIR_COUNTS_SQL})
SELECT user_a, user_b, earlier.n AS old_count, later.n AS new_count
FROM earlier FULL JOIN later USING (user_a, user_b) WHERE earlier.n IS DISTINCT FROM later.n
"""

ERASE_CLOSED_ACCOUNTS = f"""
WITH {CURRENT_PROFILES_CTE}
SELECT user_id, user_id IN (SELECT user_id FROM user_profiles) AS had_profile,
       (SELECT count(*) FROM friend_links l WHERE l.user_id = u.user_id) AS own_rows,
       (SELECT count(*) FROM friend_links l WHERE l.friend_id = u.user_id
                                              AND l.user_id != l.friend_id) AS rows_of_others
FROM last_updates u WHERE is_closed
"""
