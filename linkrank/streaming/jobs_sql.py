"""DuckDB SQL stating the final tables of the streaming jobs in :mod:`linkrank.streaming.jobs`.

Each statement reads the whole ``follow_events`` table at once: a stream that has
consumed all of it must have written exactly these rows, whatever its micro-batches.
"""

from __future__ import annotations

_FIRSTS = """
firsts AS (SELECT * FROM follow_events
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1),
valid AS (SELECT event_id, event_ts, ingest_ts, src, dst, lower(trim(action)) AS action FROM firsts
          WHERE src IS NOT NULL AND dst IS NOT NULL AND lower(trim(action)) IN ('follow', 'unfollow'))"""

FIRST_DELIVERIES = f"WITH {_FIRSTS} SELECT event_id, event_ts, ingest_ts, src, dst, action, client FROM firsts"

INVALID_EVENTS = f"""WITH {_FIRSTS}
SELECT event_id, action,
       CASE WHEN src IS NULL THEN 'missing src' WHEN dst IS NULL THEN 'missing dst'
            WHEN action IS NULL THEN 'missing action' ELSE 'unknown action' END AS reason
FROM firsts
WHERE src IS NULL OR dst IS NULL OR action IS NULL OR lower(trim(action)) NOT IN ('follow', 'unfollow')"""

LATE_EVENTS = f"""WITH {_FIRSTS}
SELECT event_id, event_ts, ingest_ts, (epoch_us(ingest_ts) - epoch_us(event_ts)) // 1000000 AS lateness_seconds
FROM firsts WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 172800000000"""

DEGREE_COUNTS = f"""WITH {_FIRSTS}
SELECT dst, count(*) FILTER (WHERE action = 'follow') AS follows,
       count(*) FILTER (WHERE action = 'unfollow') AS unfollows,
       count(*) FILTER (WHERE action = 'follow') - count(*) FILTER (WHERE action = 'unfollow') AS net
FROM valid GROUP BY dst"""

FOLLOW_STATE = f"""WITH {_FIRSTS},
w AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_ts DESC, event_id DESC) = 1)
SELECT src, dst, event_ts AS since FROM w WHERE action = 'follow'"""

HOURLY_FOLLOWS = f"""WITH {_FIRSTS}
SELECT dst, date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS follows
FROM valid
WHERE action = 'follow' AND epoch_us(ingest_ts) - epoch_us(event_ts) <= 172800000000
GROUP BY ALL"""

QUICK_UNFOLLOWS = f"""WITH {_FIRSTS},
ordered AS (SELECT *, lead(action) OVER w AS next_action, lead(event_ts) OVER w AS next_ts FROM valid
            WHERE epoch_us(ingest_ts) - epoch_us(event_ts) <= 172800000000
            WINDOW w AS (PARTITION BY src, dst ORDER BY event_ts, event_id))
SELECT event_id, src, dst, event_ts AS followed_at, next_ts AS unfollowed_at FROM ordered
WHERE action = 'follow' AND next_action = 'unfollow' AND epoch_us(next_ts) - epoch_us(event_ts) <= 86400000000"""
