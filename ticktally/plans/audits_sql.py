"""Expected-result SQL (DuckDB) for the delivery audits."""

REDELIVERY_REPORT_SQL = """
WITH per AS (SELECT topic, "partition", "offset", count(*) AS copies FROM kafka_records GROUP BY ALL)
SELECT topic, "partition", sum(copies)::BIGINT AS rows, count(*)::BIGINT AS records,
       (sum(copies) - count(*))::BIGINT AS repeats, max(copies)::BIGINT AS max_copies
FROM per GROUP BY ALL
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM kafka_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

PARTITION_OFFSETS_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM kafka_records)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*)::BIGINT AS records,
       max("offset") + 1 AS next_offset, min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0)::BIGINT AS empty_values
FROM rec GROUP BY ALL
"""

_FLAGGED = """
WITH rec AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM kafka_records),
wm AS (
  SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS w
  FROM rec
),
flagged AS (SELECT *, coalesce(epoch_us("timestamp") < w, false) AS late FROM wm)
"""

LATE_RECORD_REPORT_SQL = _FLAGGED + """
SELECT topic, "partition", "offset", "timestamp" AS ts, make_timestamp(w) AS watermark,
       (w + 600000000 - epoch_us("timestamp")) / 1e6 AS lag_s
FROM flagged WHERE late
"""

ON_TIME_TOPIC_COUNTS_SQL = _FLAGGED + """
SELECT topic, make_timestamp((floor(epoch_us("timestamp") / 300000000)::BIGINT + 1) * 300000000) AS window_end,
       count(*) FILTER (WHERE NOT late)::BIGINT AS records, count(*) FILTER (WHERE late)::BIGINT AS late_dropped
FROM flagged WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY ALL HAVING count(*) FILTER (WHERE NOT late) > 0
"""
