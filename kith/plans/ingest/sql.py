"""DuckDB SQL equivalents of the ingestion and validation jobs."""

from kith.sql import LENIENT_LINES_CTE, TAB_LINES_CTE, USER_ROWS_CTE

LOAD_ADJACENCY = f"""
WITH {TAB_LINES_CTE}
SELECT line_no,
       CASE WHEN user_id IS NULL THEN 'bad_owner' WHEN field_count = 1 THEN 'no_list'
            WHEN field_count = 2 THEN 'ok' ELSE 'extra_fields' END AS status,
       user_id, array_to_string(ids, ',') AS friends, len(ids) AS friend_count, bad_tokens
FROM tab_lines
"""

LOAD_ADJACENCY_LOOSE = f"""
WITH {LENIENT_LINES_CTE}
SELECT user_id, array_to_string(l.friends, ',') AS friends, len(l.friends) AS friend_count
FROM loose_lines l
"""

VALIDATE_USERS = f"""
WITH {USER_ROWS_CTE}
SELECT *, CASE WHEN user_id IS NULL THEN 'bad_id' WHEN dob IS NULL THEN 'bad_dob' END
          AS reject_reason
FROM user_rows
"""

USER_DIRECTORY = f"WITH {USER_ROWS_CTE} SELECT * FROM directory"

ADJACENCY_AUDIT = f"""
WITH {TAB_LINES_CTE},
owned AS (SELECT * FROM tab_lines WHERE user_id IS NOT NULL),
given AS (SELECT user_id, friend_id, count(*) AS times FROM listings GROUP BY 1, 2)
SELECT 'bad_owner' AS defect, count(*) AS occurrences FROM tab_lines WHERE user_id IS NULL
UNION ALL SELECT 'extra_fields', count(*) FROM owned WHERE field_count > 2
UNION ALL SELECT 'bad_friend', coalesce(sum(bad_tokens), 0)::BIGINT FROM owned
UNION ALL SELECT 'repeated_owner', count(*) FROM (
  SELECT user_id FROM owned WHERE field_count = 2 GROUP BY 1 HAVING count(*) > 1
)
UNION ALL SELECT 'repeated_link', count(*) FROM given WHERE times > 1
UNION ALL SELECT 'self_link', count(*) FROM given WHERE user_id = friend_id
UNION ALL SELECT 'one_way_link', count(*)
FROM given l ANTI JOIN given r ON r.user_id = l.friend_id AND r.friend_id = l.user_id
"""
