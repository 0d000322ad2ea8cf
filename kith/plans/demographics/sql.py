"""DuckDB SQL equivalents of the age and location jobs."""

from kith.sources.tables import REPORTING_DATE
from kith.sql import FRIENDS_CTE, LINKS_CTE, PEOPLE_CTE

_AVERAGES = f"""{PEOPLE_CTE},
averages AS (
  SELECT l.user_id, count(*) AS aged_links, (sum(age) // count(*))::BIGINT AS avg_friend_age
  FROM friend_links l JOIN people p ON p.user_id = l.friend_id WHERE dob IS NOT NULL GROUP BY 1
)"""

AVG_FRIEND_AGE = f"""
WITH {_AVERAGES}
SELECT user_id, address, aged_links, avg_friend_age FROM averages LEFT JOIN people USING (user_id)
"""

YOUNGEST_CIRCLES_BY_STATE = f"""
WITH {_AVERAGES}
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY avg_friend_age, user_id))::INT AS position,
       user_id, avg_friend_age, avg(avg_friend_age) OVER (PARTITION BY state) AS state_mean
FROM averages JOIN people USING (user_id) WHERE state IS NOT NULL QUALIFY position <= 15
"""

FRIEND_AGE_SPREAD = f"""
WITH {LINKS_CTE}, {PEOPLE_CTE}
SELECT l.user_id, count(*) AS aged_friends, min(age) AS min_age, max(age) AS max_age,
       median(age) AS median_age, stddev_pop(age) AS stddev_age,
       first(friend_id ORDER BY dob, friend_id) AS oldest_friend_id
FROM links l JOIN people p ON p.user_id = l.friend_id WHERE dob IS NOT NULL GROUP BY 1
"""

AGE_MIXING = f"""
WITH {LINKS_CTE}, {FRIENDS_CTE}, {PEOPLE_CTE},
bands AS (SELECT user_id, (floor(age / 10) * 10)::INT AS band FROM people WHERE dob IS NOT NULL),
matrix AS (
  SELECT a.band AS user_band, b.band AS friend_band, count(*) AS ties
  FROM friends f JOIN bands a USING (user_id) JOIN bands b ON b.user_id = f.friend_id GROUP BY 1, 2
)
SELECT *, ties / sum(ties) OVER (PARTITION BY user_band) AS share,
       share / (sum(ties) OVER (PARTITION BY friend_band) / sum(ties) OVER ()) AS lift
FROM matrix
"""

UPCOMING_FRIEND_BIRTHDAYS = f"""
WITH {LINKS_CTE}, {PEOPLE_CTE}
SELECT l.user_id, friend_id,
       make_date({REPORTING_DATE.year}, month(dob), 1) + (day(dob) - 1)::INT AS birthday,
       ({REPORTING_DATE.year} - year(dob))::INT AS turns, label
FROM links l JOIN people p ON p.user_id = l.friend_id
WHERE turns > 0 AND birthday - DATE '{REPORTING_DATE}' BETWEEN 0 AND 6
"""

CITY_FRIENDSHIP_FLOWS = f"""
WITH {LINKS_CTE}, {FRIENDS_CTE}, {PEOPLE_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY state, city) AS residents FROM homes)
SELECT a.state, a.city, b.state AS friend_state, b.city AS friend_city, count(*) AS ties,
       count(*) / sum(count(*)) OVER (PARTITION BY a.state, a.city) AS share,
       count(*) / (max(a.residents) * max(b.residents)) AS connectedness
FROM friends f JOIN sized a USING (user_id) JOIN sized b ON b.user_id = f.friend_id
GROUP BY 1, 2, 3, 4
"""
