"""Expected-result SQL (DuckDB) for the record reports and the record-level queries."""

from ticktally.plans.counting_sql import COUNTED_RECORDS_CTE

_DISTINCT = """
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", decode("key") AS record_key, decode(value) AS payload, "timestamp" AS ts
  FROM kafka_records
)
"""

BATCH_TICKS_SQL = f"""
WITH {_DISTINCT}
SELECT topic, "partition", "offset", make_timestamp((floor(epoch_us(ts) / 1000000)::BIGINT + 1) * 1000000) AS batch_tick
FROM rec
"""

BATCH_SIZES_SQL = f"""
WITH {COUNTED_RECORDS_CTE}
SELECT make_timestamp((floor(ts / 1000000)::BIGINT + 1) * 1000000) AS batch_tick,
       count(*)::BIGINT AS records, count(DISTINCT key)::BIGINT AS keys
FROM r GROUP BY ALL
"""

CONSOLE_PREVIEW_SQL = f"""
WITH {_DISTINCT},
tagged AS (
  SELECT (floor(epoch_us(ts) / 1000000)::BIGINT + 1) * 1000000 AS b, payload,
         row_number() OVER (PARTITION BY (floor(epoch_us(ts) / 1000000)::BIGINT + 1)
                            ORDER BY ts, topic, "partition", "offset") AS rn
  FROM rec
)
SELECT make_timestamp(b) AS batch_tick, rn::INTEGER AS rn, payload FROM tagged WHERE rn <= 10
"""

DISTINCT_PAYLOADS_HOURLY_SQL = f"""
WITH {COUNTED_RECORDS_CTE}
SELECT make_timestamp((floor(ts / 3600000000)::BIGINT + 1) * 3600000000) AS tick,
       count(DISTINCT key)::BIGINT AS distinct_keys, count(*)::BIGINT AS records
FROM r GROUP BY ALL
"""

PAYLOAD_INVENTORY_SQL = f"""
WITH {COUNTED_RECORDS_CTE}
SELECT key, count(*)::BIGINT AS records, make_timestamp(min(ts)) AS first_ts, make_timestamp(max(ts)) AS last_ts,
       count(DISTINCT topic)::BIGINT AS topics, strlen(key)::BIGINT AS bytes
FROM r GROUP BY key
"""

_HOT = f"""
WITH {COUNTED_RECORDS_CTE},
counts AS (SELECT key, count(*)::BIGINT AS records FROM r GROUP BY key),
total AS (SELECT count(*) AS n FROM r)
"""

HOT_KEY_SHARE_SQL = _HOT + """
SELECT key, records, records::DOUBLE / n AS share, rank() OVER (ORDER BY records DESC)::INTEGER AS rank
FROM counts, total WHERE records >= 0.01 * n
"""

APPROX_HEAVY_HITTERS_SQL = _HOT + """
SELECT key, records AS est_records, records::DOUBLE / n AS share FROM counts, total WHERE records >= 0.01 * n
"""

CUSTOM_TRANSFORM_SQL = f"""
WITH {COUNTED_RECORDS_CTE},
keyed AS (
  SELECT json_extract_string(key, '$.openid') AS openid, ts FROM r
  WHERE json_valid(key) AND json_type(key) = 'OBJECT' AND json_type(key, '$.openid') = 'VARCHAR'
)
SELECT openid, make_timestamp((floor(ts / 3600000000)::BIGINT + 1) * 3600000000) AS tick, count(*)::BIGINT AS cnt
FROM keyed GROUP BY ALL
"""

KAFKA_SOURCE_SQL = f"""
WITH {_DISTINCT}
SELECT topic, "partition", "offset", record_key, payload, ts FROM rec WHERE topic IN ('track-web', 'track-app')
"""

PAYLOAD_VALUES_SQL = f"WITH {_DISTINCT} SELECT payload FROM rec"

KEY_BY_PAYLOAD_SQL = f"WITH {_DISTINCT} SELECT payload AS key, ts, 1::BIGINT AS weight FROM rec"

DROP_EMPTY_SQL = f"""
WITH {_DISTINCT}
SELECT topic, "partition", "offset", payload, ts FROM rec WHERE payload IS NOT NULL AND payload <> ''
"""

# The 22 click-event field names, sorted.
_FIELDS = sorted([
    "pageCount", "ipCityId", "loginKey", "openid", "ip", "ipCountryId",
    "sessionId", "label", "uuid", "brVersion", "loginCount", "ipProvinceId",
    "platCode", "ipCountyid", "productCode", "browser", "fromPage", "chnCode",
    "action", "visitDate", "category", "value",
])
_FIELD_LIST = "[" + ", ".join(f"'{f}'" for f in _FIELDS) + "]"
_ALL_STRINGS = " AND ".join(f"json_type(j, '$.\"{f}\"') = 'VARCHAR'" for f in _FIELDS)
# Unicode White_Space characters.
_WS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

PAYLOAD_REASONS_CTE = f"""
WITH {_DISTINCT},
prep AS (
  SELECT *, CASE WHEN suffix(payload, chr(13) || chr(10)) THEN left(payload, length(payload) - 2)
                 WHEN suffix(payload, chr(10)) THEN left(payload, length(payload) - 1) ELSE payload END AS j
  FROM rec
),
checked AS (
  SELECT *, CASE
    WHEN payload IS NULL THEN 'null_value'
    WHEN payload = '' THEN 'empty'
    WHEN regexp_full_match(payload, '{_WS}+') THEN 'blank'
    WHEN NOT coalesce(json_valid(j), false) OR json_type(j) <> 'OBJECT' THEN 'not_json'
    WHEN list_sort(json_keys(j)) <> {_FIELD_LIST} OR NOT ({_ALL_STRINGS}) THEN 'bad_fields'
    ELSE 'ok' END AS reason
  FROM prep
)
"""

PAYLOAD_SCHEMA_VALIDATION_SQL = PAYLOAD_REASONS_CTE + """
SELECT topic, "partition", "offset", reason, reason = 'ok' AS valid FROM checked
"""

PARSED_FIELDS = ", ".join(f"json_extract_string(j, '$.\"{f}\"') AS \"{f}\"" for f in [
    "pageCount", "ipCityId", "loginKey", "openid", "ip", "ipCountryId",
    "sessionId", "label", "uuid", "brVersion", "loginCount", "ipProvinceId",
    "platCode", "ipCountyid", "productCode", "browser", "fromPage", "chnCode",
    "action", "visitDate", "category", "value",
])

CLICK_EVENT_PARSE_SQL = PAYLOAD_REASONS_CTE + f"""
SELECT topic, "partition", "offset", ts, {PARSED_FIELDS} FROM checked WHERE reason = 'ok'
"""
