"""Shared CTEs for the DuckDB reference SQL that defines each query's expected result.

The reference SQL favours simplicity over scalability and shares no code with the Spark jobs, so the
tests can use it as an independent oracle. Table names match those in the data directory.
"""

from __future__ import annotations

from kith.sources.tables import REPORTING_DATE


def parse_id_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a BIGINT id, or yields null if it is invalid."""
    digits = rf"regexp_extract({expr}, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1)"
    return f"try_cast({digits} AS BIGINT)"


AGE_EXPR = f"({REPORTING_DATE:%Y%m%d} - (year(dob) * 10000 + month(dob) * 100 + day(dob))) // 10000"
LABEL_EXPR = "concat(first_name, ': ', city)"
ADDRESS_EXPR = "concat(street, ', ', city, ', ', state)"

# CTEs over the text exports.

TAB_LINES_CTE = rf"""
tab_lines AS (
  SELECT line_no, {parse_id_sql("fields[1]")} AS user_id, len(fields) AS field_count,
         CASE WHEN user_id IS NOT NULL AND len(fields) = 2 THEN string_split(fields[2], ',')
              ELSE [] END AS tokens,
         [id FOR id IN [{parse_id_sql("token")} FOR token IN tokens] IF id IS NOT NULL] AS ids,
         len([token FOR token IN tokens IF token != '']) - len(ids) AS bad_tokens
  FROM (
    SELECT line_no,
           string_split(regexp_replace(line, '^[\x00- ]+|[\x00- ]+$', '', 'g'), chr(9)) AS fields
    FROM adjacency_lines
  )
),
listings AS (SELECT user_id, unnest(ids) AS friend_id FROM tab_lines)"""

EXPORTED_LINKS_CTE = f"""{TAB_LINES_CTE},
links AS (SELECT DISTINCT user_id, friend_id FROM listings WHERE user_id != friend_id)"""

LENIENT_LINES_CTE = rf"""
loose_lines AS (
  SELECT ids[1] AS user_id, [id FOR id IN ids[2:] IF id IS NOT NULL] AS friends
  FROM (
    SELECT [{parse_id_sql("token")} FOR token IN string_split_regex(line, '[,\t-\r ]')] AS ids
    FROM adjacency_lines
  )
  WHERE ids[1] IS NOT NULL
)"""

USER_ROWS_CTE = f"""
user_rows AS (
  SELECT line_no, {parse_id_sql("f[1]")} AS user_id, nullif(f[2], '') AS first_name,
         nullif(f[3], '') AS last_name, nullif(f[4], '') AS street, nullif(f[5], '') AS city,
         nullif(f[6], '') AS state, nullif(f[7], '') AS postcode, nullif(f[8], '') AS country,
         nullif(f[9], '') AS handle,
         (make_date(try_cast(born.y AS INT), 1, 1) + to_months(try_cast(born.m AS INT) - 1)
            + to_days(try_cast(born.d AS INT) - 1))::DATE AS dob
  FROM (
    SELECT line_no, string_split(line, ',') AS f,
           regexp_extract(
             f[10], '^([0-9][0-9]?)/([0-9][0-9]?)/([0-9]{{4}})(?:[^0-9]|$)', ['m', 'd', 'y']
           ) AS born
    FROM user_lines
  )
),
directory AS (
  SELECT user_id, count(*) OVER (PARTITION BY user_id) AS versions, {LABEL_EXPR} AS label,
         {ADDRESS_EXPR} AS address, {AGE_EXPR} AS age
  FROM user_rows WHERE user_id IS NOT NULL
  QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
)"""

# CTEs over the stored tables and event feeds.

LINKS_CTE = "links AS (SELECT DISTINCT user_id, friend_id FROM friend_links WHERE user_id != friend_id)"

PEOPLE_CTE = f"""
people AS (SELECT *, {LABEL_EXPR} AS label, {ADDRESS_EXPR} AS address, {AGE_EXPR} AS age FROM user_profiles),
homes AS (
  SELECT user_id, state, city FROM user_profiles WHERE state IS NOT NULL AND city IS NOT NULL
)"""

VALID_EVENTS_CTE = """
counted AS (
  SELECT DISTINCT * FROM link_events WHERE kind IN ('add', 'remove') AND friend_id != user_id
),
adds AS (SELECT * FROM counted WHERE kind = 'add')"""

CURRENT_LINKS_CTE = f"""{VALID_EVENTS_CTE},
deciding AS (
  SELECT * FROM counted QUALIFY row_number() OVER (
    PARTITION BY user_id, friend_id ORDER BY event_time DESC, event_id DESC
  ) = 1
),
current_links AS (
  SELECT user_id, friend_id, event_time AS linked_at, event_id AS last_event_id
  FROM deciding WHERE kind = 'add'
  UNION ALL
  SELECT user_id, friend_id, min(linked_at), NULL
  FROM friend_links ANTI JOIN deciding USING (user_id, friend_id)
  WHERE user_id != friend_id GROUP BY 1, 2
)"""

CURRENT_PROFILES_CTE = """
last_updates AS (
  SELECT * FROM profile_updates
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1
),
current_profiles AS (
  SELECT user_id, first_name, last_name, street, city, state, dob, update_id AS last_update_id
  FROM last_updates WHERE NOT is_closed
  UNION ALL
  SELECT *, NULL FROM user_profiles ANTI JOIN last_updates USING (user_id)
)"""

# CTEs that require a ``links`` CTE to be defined earlier in the query.

FRIENDS_CTE = """
friends AS (
  SELECT l.user_id, l.friend_id
  FROM links l JOIN links r ON r.user_id = l.friend_id AND r.friend_id = l.user_id
),
pairs AS (SELECT user_id AS user_a, friend_id AS user_b FROM friends WHERE user_id < friend_id),
sizes AS (SELECT user_id, count(*) AS friend_count FROM friends GROUP BY 1)"""


def build_mutual_friends_cte(name: str, pairs: str, links: str) -> str:
    """Build the CTE ``name``: one ``pairs`` row per ``mutual_id`` both users list in ``links``.

    The first join is materialised so that DuckDB cannot reorder the joins and start with a
    self-join of ``links`` on ``friend_id``.
    """
    return f"""
{name}_of_a AS MATERIALIZED (
  SELECT p.*, a.friend_id AS mutual_id FROM {pairs} p JOIN {links} a ON a.user_id = p.user_a
),
{name} AS (
  SELECT p.* FROM {name}_of_a p JOIN {links} b ON b.user_id = p.user_b AND b.friend_id = p.mutual_id
)"""


# For each friendship, the intersection of the two users' adjacency lists.
MUTUAL_FRIENDS_CTE = f"""{FRIENDS_CTE}, {build_mutual_friends_cte("common", "pairs", "links")},
pair_counts AS (
  SELECT user_a, user_b, count(*) AS mutual_count,
         string_agg(mutual_id::VARCHAR, ',' ORDER BY mutual_id) AS mutual
  FROM common GROUP BY 1, 2
)"""

# For each friendship, the users with a reciprocal link to both members.
TRIANGLES_CTE = (
    f"{FRIENDS_CTE}, {build_mutual_friends_cte('corners', 'pairs', 'friends')}"
)
