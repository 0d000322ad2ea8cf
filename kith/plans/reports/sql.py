"""DuckDB reference SQL for the report queries."""

from kith.sql import (
    MUTUAL_FRIENDS_CTE,
    EXPORTED_LINKS_CTE,
    LENIENT_LINES_CTE,
    USER_ROWS_CTE,
)

_FRIEND_AGES_CTES = f"""{LENIENT_LINES_CTE}, {USER_ROWS_CTE},
friend_ages AS (
  SELECT l.user_id, d.age AS friend_age
  FROM (SELECT user_id, unnest(friends) AS friend_id FROM loose_lines) l
  LEFT JOIN directory d ON d.user_id = l.friend_id
)"""

MUTUAL_FRIENDS = f"""
WITH {EXPORTED_LINKS_CTE}, {MUTUAL_FRIENDS_CTE}
SELECT user_a, user_b, mutual, concat(user_a, ',', user_b, chr(9), mutual) AS line FROM pair_counts
"""

TOP_MUTUAL_PAIRS = f"""
WITH {EXPORTED_LINKS_CTE}, {MUTUAL_FRIENDS_CTE}
SELECT (row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b))::INT AS position, *,
       concat(user_a, ',', user_b, chr(9), mutual_count, chr(9), mutual) AS line
FROM pair_counts QUALIFY position <= 10
"""

MUTUAL_FRIEND_PROFILES = f"""
WITH {EXPORTED_LINKS_CTE}, {MUTUAL_FRIENDS_CTE}, {USER_ROWS_CTE},
listed AS (
  SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
  FROM links QUALIFY count(*) OVER (PARTITION BY user_id) > 1
),
labelled AS (
  SELECT user_a, user_b, string_agg(coalesce(label, 'null'), ',' ORDER BY mutual_id) AS labels
  FROM common LEFT JOIN directory ON user_id = mutual_id GROUP BY 1, 2
)
SELECT user_a, user_b, concat('[', labels, ']') AS profiles,
       concat(user_a, ',', user_b, chr(9), profiles) AS line
FROM listed LEFT JOIN labelled USING (user_a, user_b)
"""

LOWEST_AVG_FRIEND_AGE = f"""
WITH {_FRIEND_AGES_CTES},
lowest AS (
  SELECT user_id, (sum(friend_age) // count(*))::BIGINT AS avg_friend_age
  FROM friend_ages WHERE friend_age IS NOT NULL GROUP BY 1 ORDER BY 2, 1 LIMIT 15
)
SELECT (row_number() OVER (ORDER BY avg_friend_age DESC, user_id DESC))::INT AS position, user_id,
       address, avg_friend_age, concat(user_id, chr(9), address, ', ', avg_friend_age) AS line
FROM lowest LEFT JOIN directory USING (user_id)
"""

SAVED_PAIR_COUNTS = f"""
WITH {EXPORTED_LINKS_CTE}, {MUTUAL_FRIENDS_CTE}
SELECT *, rank() OVER (ORDER BY mutual_count DESC) AS count_rank FROM pair_counts
"""

SAVED_FRIEND_AGES = f"WITH {_FRIEND_AGES_CTES} SELECT * FROM friend_ages"

# Restarting from saved intermediate files must produce identical results.
TOP_PAIRS_FROM_SAVED_COUNTS = TOP_MUTUAL_PAIRS
YOUNGEST_FROM_SAVED_AGES = LOWEST_AVG_FRIEND_AGE

ALL_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, count(*) AS line_count,
           coalesce(sum(strlen(line) + 1), 0)::BIGINT AS byte_count
    FROM ({query})"""
    for report, query in {
        "mutual_friends": MUTUAL_FRIENDS,
        "top_mutual_pairs": TOP_MUTUAL_PAIRS,
        "mutual_friend_profiles": MUTUAL_FRIEND_PROFILES,
        "lowest_avg_friend_age": LOWEST_AVG_FRIEND_AGE,
    }.items()
)
