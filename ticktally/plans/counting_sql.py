"""Expected-result SQL (DuckDB) for the counting queries, computed by brute force.

Each query reads views named like the tables.  Window counts list every
tick of each record, or count records in the window at candidate ticks,
so they share no logic with the delta plan.  Times are microseconds
until the final ``make_timestamp``.
"""

# Counted records: each landed record once, payload decoded, null and empty payloads dropped.
COUNTED_RECORDS_CTE = """
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", decode(value) AS payload, epoch_us("timestamp") AS ts
  FROM kafka_records
),
r AS (SELECT payload AS key, ts, topic FROM rec WHERE payload IS NOT NULL AND payload <> '')
"""

COUNTED_FEED_CTE = """
r AS (SELECT value AS key, epoch_us(arrival_ts) AS ts FROM feed_lines WHERE value <> '')
"""

COUNTED_BURST_CTE = """
r AS (SELECT payload AS key, epoch_us(ts) AS ts FROM (SELECT DISTINCT * FROM burst_records) WHERE payload <> '')
"""


def sliding_sql(window_s: int, slide_s: int, value: str = "cnt") -> str:
    """Every positive (key, tick) count: each record listed at every tick T with T - W <= ts < T."""
    w, s = window_s * 1_000_000, slide_s * 1_000_000
    return f"""
WITH {COUNTED_RECORDS_CTE},
spans AS (
  SELECT key, (floor(ts / {s})::BIGINT + 1) * {s} AS first_tick, floor((ts + {w}) / {s})::BIGINT * {s} AS last_tick
  FROM r
),
ticks AS (SELECT key, unnest(generate_series(first_tick, last_tick, {s})) AS tick FROM spans WHERE last_tick >= first_tick)
SELECT key, make_timestamp(tick) AS tick, count(*)::BIGINT AS {value} FROM ticks GROUP BY key, tick
"""


def _moves_cte(records_cte: str, window_s: int, slide_s: int) -> str:
    """``moves(key, tick, cnt)``: ticks where the count differs from the tick before, by range counts."""
    w, s = window_s * 1_000_000, slide_s * 1_000_000
    return f"""
WITH {records_cte},
cand AS (
  SELECT DISTINCT key, tick FROM (
    SELECT key, (floor(ts / {s})::BIGINT + 1) * {s} AS tick FROM r
    UNION ALL
    SELECT key, (floor((ts + {w}) / {s})::BIGINT + 1) * {s} FROM r)
),
counted AS (
  SELECT c.key, c.tick,
         count(*) FILTER (WHERE r.ts >= c.tick - {w} AND r.ts < c.tick)::BIGINT AS cnt,
         count(*) FILTER (WHERE r.ts >= c.tick - {s} - {w} AND r.ts < c.tick - {s})::BIGINT AS before
  FROM cand c JOIN r ON r.key = c.key AND r.ts >= c.tick - {s} - {w} AND r.ts < c.tick
  GROUP BY c.key, c.tick
),
moves AS (SELECT key, tick, cnt FROM counted WHERE cnt <> before)
"""


def immediate_sql(window_s: int, slide_s: int) -> str:
    """The change log with zeros at the tick the count falls to zero."""
    return _moves_cte(COUNTED_RECORDS_CTE, window_s, slide_s) + \
        "SELECT key, make_timestamp(tick) AS tick, cnt FROM moves"


def idle_sql(window_s: int, slide_s: int, ttl_s: int, records_cte: str = COUNTED_RECORDS_CTE) -> str:
    """The change log with idle zeros.

    A zero at z is cancelled when some record of the key that is counted at
    all (its leave tick is after its enter tick) enters in
    ``(z, z + floor(TTL / S) * S]``; kept zeros move to ``z + floor(TTL / S) * S``;
    then a row equal to the previous kept row of its key is dropped.
    """
    w, s = window_s * 1_000_000, slide_s * 1_000_000
    ttl = (ttl_s * 1_000_000 // s) * s
    return _moves_cte(records_cte, window_s, slide_s) + f""",
kept AS (
  SELECT m.key, m.tick, m.cnt FROM moves m
  WHERE m.cnt > 0 OR NOT EXISTS (
    SELECT 1 FROM r WHERE r.key = m.key
      AND (floor(r.ts / {s})::BIGINT + 1) * {s} > m.tick
      AND (floor(r.ts / {s})::BIGINT + 1) * {s} <= m.tick + {ttl}
      AND floor((r.ts + {w}) / {s}) > floor(r.ts / {s}))
),
seq AS (SELECT key, tick, cnt, lag(cnt) OVER (PARTITION BY key ORDER BY tick) AS prev FROM kept)
SELECT key, make_timestamp(CASE WHEN cnt = 0 THEN tick + {ttl} ELSE tick END) AS tick, cnt
FROM seq WHERE prev IS NULL OR prev <> cnt
"""


WINDOW_COUNT_JOB_SQL = idle_sql(7200, 1, 14400)
EMIT_ON_CHANGE_SQL = idle_sql(60, 1, 120)
EMIT_ON_CHANGE_IMMEDIATE_SQL = immediate_sql(7200, 1)
INCREMENTAL_COUNT_SQL = immediate_sql(600, 1)
FEED_COUNT_JOB_SQL = idle_sql(60, 1, 120, COUNTED_FEED_CTE)
HOT_KEY_CHANGE_LOG_SQL = idle_sql(7200, 1, 14400, COUNTED_BURST_CTE)
SLIDING_COUNT_SQL = sliding_sql(60, 1)
SLIDING_COUNT_LONG_WINDOW_SQL = sliding_sql(7200, 600)
APPROX_SLIDING_COUNT_SQL = sliding_sql(7200, 600, "est_cnt")

TUMBLING_COUNT_SQL = f"""
WITH {COUNTED_RECORDS_CTE}
SELECT key, make_timestamp((floor(ts / 3600000000)::BIGINT + 1) * 3600000000) AS tick, count(*)::BIGINT AS cnt
FROM r GROUP BY ALL
"""

CHANGE_VOLUME_PER_MINUTE_SQL = f"""
WITH changes AS ({WINDOW_COUNT_JOB_SQL})
SELECT date_trunc('minute', tick) AS minute, count(*)::BIGINT AS changes,
       count(*) FILTER (WHERE cnt = 0)::BIGINT AS zeros, count(DISTINCT key)::BIGINT AS keys
FROM changes GROUP BY ALL
"""

_AT = "epoch_us(TIMESTAMP '2024-05-07 21:00:00')"
_AS_OF = "TIMESTAMP '2024-05-07 12:00:00'"

ACTIVE_KEYS_SQL = f"""
WITH {COUNTED_RECORDS_CTE}
SELECT key, count(*)::BIGINT AS cnt FROM r WHERE ts >= {_AT} - 7200000000 AND ts < {_AT} GROUP BY key
"""

ACTIVE_KEY_COUNT_PER_TICK_SQL = f"""
WITH counts AS ({SLIDING_COUNT_LONG_WINDOW_SQL})
SELECT tick, count(*)::BIGINT AS active_keys, sum(cnt)::BIGINT AS records FROM counts GROUP BY tick
"""

TOP_PAYLOADS_AT_TICK_SQL = f"""
WITH counts AS ({ACTIVE_KEYS_SQL}),
ranked AS (SELECT row_number() OVER (ORDER BY cnt DESC, key) AS rank, key, cnt FROM counts)
SELECT rank::INTEGER AS rank, key, cnt FROM ranked WHERE rank <= 10
"""

TOP_PAYLOADS_HOURLY_SQL = f"""
WITH hourly AS ({TUMBLING_COUNT_SQL}),
ranked AS (SELECT tick, row_number() OVER (PARTITION BY tick ORDER BY cnt DESC, key) AS rank, key, cnt FROM hourly)
SELECT tick, rank::INTEGER AS rank, key, cnt FROM ranked WHERE rank <= 5
"""

COUNT_SPIKE_ALERTS_SQL = f"""
WITH hourly AS ({TUMBLING_COUNT_SQL})
SELECT h.key, h.tick, h.cnt, coalesce(p.cnt, 0)::BIGINT AS prev_cnt
FROM hourly h LEFT JOIN hourly p ON p.key = h.key AND p.tick = h.tick - INTERVAL 1 HOUR
WHERE h.cnt >= 50 AND h.cnt >= 3 * coalesce(p.cnt, 0)
"""

PAYLOAD_PEAK_COUNT_SQL = f"""
WITH {COUNTED_RECORDS_CTE},
cand AS (SELECT DISTINCT key, (floor(ts / 1000000)::BIGINT + 1) * 1000000 AS tick FROM r),
counted AS (
  SELECT c.key, c.tick, count(*)::BIGINT AS cnt
  FROM cand c JOIN r ON r.key = c.key AND r.ts >= c.tick - 7200000000 AND r.ts < c.tick GROUP BY ALL
)
SELECT key, max(cnt) AS peak_cnt, make_timestamp(arg_min(tick, struct_pack(n := -cnt, t := tick))) AS peak_tick
FROM counted GROUP BY key
"""

_PROD_MOVES = _moves_cte(COUNTED_RECORDS_CTE, 7200, 1)

KEY_PRESENCE_INTERVALS_SQL = _PROD_MOVES + """,
marked AS (SELECT key, tick, cnt, lag(cnt) OVER (PARTITION BY key ORDER BY tick) AS prev FROM moves),
starts AS (SELECT key, tick AS start_tick FROM marked WHERE cnt > 0 AND coalesce(prev, 0) = 0),
spans AS (
  SELECT s.key, s.start_tick,
         (SELECT min(m.tick) FROM moves m WHERE m.key = s.key AND m.tick > s.start_tick AND m.cnt = 0) AS end_tick
  FROM starts s
)
SELECT sp.key, make_timestamp(sp.start_tick) AS start_tick, make_timestamp(sp.end_tick) AS end_tick,
       (SELECT max(m.cnt) FROM moves m WHERE m.key = sp.key AND m.tick >= sp.start_tick AND m.tick < sp.end_tick) AS peak_cnt,
       (SELECT count(*) FROM r WHERE r.key = sp.key AND r.ts >= sp.start_tick - 1000000 AND r.ts < sp.end_tick - 7200000000)::BIGINT AS records
FROM spans sp
"""

PENDING_EXPIRIES_AS_OF_SQL = _PROD_MOVES + f""",
upto AS (
  SELECT key, tick, cnt, lag(cnt) OVER (PARTITION BY key ORDER BY tick) AS prev,
         row_number() OVER (PARTITION BY key ORDER BY tick DESC) AS back
  FROM moves WHERE tick <= epoch_us({_AS_OF})
)
SELECT key, prev AS last_cnt, make_timestamp(tick) AS left_at, make_timestamp(tick + 14400000000) AS zero_at
FROM upto WHERE back = 1 AND cnt = 0 AND tick + 14400000000 > epoch_us({_AS_OF})
"""

_LATEST_AS_OF = f"""
latest AS (
  SELECT key AS id, arg_max(cnt, tick) AS cnt, max(tick) AS tick
  FROM ({WINDOW_COUNT_JOB_SQL}) WHERE tick <= {_AS_OF} GROUP BY key
)
"""

RESULT_TABLE_AS_OF_SQL = f"""
WITH {_LATEST_AS_OF}
SELECT coalesce(d.id, l.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN l.cnt ELSE d.cnt END AS cnt,
       CASE WHEN l.id IS NOT NULL THEN l.tick ELSE d.updated_at END AS updated_at,
       d.note
FROM result_docs d FULL OUTER JOIN latest l ON d.id = l.id
"""

STORE_RECONCILIATION_SQL = f"""
WITH {_LATEST_AS_OF}
SELECT coalesce(d.id, l.id) AS id, d.cnt AS stored_cnt, l.cnt AS expected_cnt,
       CASE WHEN d.id IS NULL THEN 'missing' WHEN l.id IS NULL THEN 'unexpected'
            WHEN d.cnt IS NULL THEN 'null_count' ELSE 'different' END AS status
FROM result_docs d FULL OUTER JOIN latest l ON d.id = l.id
WHERE NOT (d.cnt IS NOT NULL AND l.cnt IS NOT NULL AND d.cnt = l.cnt)
"""

STATE_KEYS_PER_MINUTE_SQL = f"""
WITH changes AS ({WINDOW_COUNT_JOB_SQL}),
marked AS (
  SELECT key, tick, cnt, lag(cnt) OVER (PARTITION BY key ORDER BY tick) AS prev FROM changes
),
per_minute AS (
  SELECT (floor(epoch_us(tick) / 60000000)::BIGINT + 1) * 60000000 AS m,
         count(*) FILTER (WHERE cnt > 0 AND (prev IS NULL OR prev = 0))::BIGINT AS started,
         count(*) FILTER (WHERE cnt = 0)::BIGINT AS ended
  FROM marked GROUP BY ALL
)
SELECT make_timestamp(m) AS minute, started, ended,
       sum(started - ended) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS held
FROM per_minute
"""
