"""Expected-result SQL (DuckDB) for the reports on click events."""

from ticktally.functions.payloads import CLICK_EVENT_FIELDS
from ticktally.plans.reports_sql import CLICK_EVENT_PARSE_SQL, PARSED_FIELDS, PAYLOAD_REASONS_CTE

VISITOR_SESSIONS_SQL = f"""
WITH clicks AS (SELECT * FROM ({CLICK_EVENT_PARSE_SQL}) WHERE openid <> ''),
marked AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000, true)::INTEGER AS opens
  FROM clicks WINDOW w AS (PARTITION BY openid ORDER BY ts, topic, "partition", "offset")
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY openid ORDER BY ts, topic, "partition", "offset") AS visit FROM marked)
SELECT openid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS clicks, count(DISTINCT "fromPage") AS pages,
       first("fromPage" ORDER BY ts, topic, "partition", "offset") AS entry_page,
       last("fromPage" ORDER BY ts, topic, "partition", "offset") AS exit_page
FROM numbered GROUP BY openid, visit
"""

TWO_HOUR_TRAFFIC_REPORT_SQL = f"""
WITH clicks AS (
  SELECT *, make_timestamp((floor(epoch_us(ts) / 7200000000)::BIGINT + 1) * 7200000000) AS window_end FROM ({CLICK_EVENT_PARSE_SQL})
),
levels AS (
  SELECT window_end, "platCode", "ipProvinceId", openid FROM clicks
  UNION ALL SELECT window_end, "platCode", NULL, openid FROM clicks
  UNION ALL SELECT window_end, NULL, NULL, openid FROM clicks
)
SELECT window_end, "platCode", "ipProvinceId", count(*) AS clicks,
       count(DISTINCT openid) FILTER (WHERE openid <> '') AS visitors, count(*) FILTER (WHERE openid = '') AS anonymous
FROM levels GROUP BY ALL
"""

_EVENT = ", ".join(f'"{name}"' for name in CLICK_EVENT_FIELDS)

SPLIT_PAYLOAD_COUNTS_SQL = PAYLOAD_REASONS_CTE + f""",
strings AS (SELECT payload, {PARSED_FIELDS}, count(*) AS n FROM checked WHERE reason = 'ok' GROUP BY ALL)
SELECT first(payload ORDER BY n DESC, payload) AS main_key, count(*) AS variants, sum(n)::BIGINT AS records, max(n) AS main_records
FROM strings GROUP BY {_EVENT} HAVING count(*) > 1
"""
