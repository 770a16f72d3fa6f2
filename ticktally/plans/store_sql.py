"""Expected-result SQL (DuckDB) for the update stream, result store and bulk item queries."""

_UPDATES = "u AS (SELECT DISTINCT id, cnt, tick FROM doc_updates WHERE id <> '')"

LATEST_UPDATE_PER_ID_SQL = f"""
WITH {_UPDATES}
SELECT id, arg_max(cnt, tick) AS cnt, max(tick) AS tick, count(*)::BIGINT AS updates FROM u GROUP BY id
"""

KEYED_UPSERT_SQL = f"""
WITH latest AS ({LATEST_UPDATE_PER_ID_SQL})
SELECT coalesce(d.id, l.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN l.cnt ELSE d.cnt END AS cnt,
       CASE WHEN l.id IS NOT NULL THEN l.tick ELSE d.updated_at END AS updated_at,
       d.note
FROM result_docs d FULL OUTER JOIN latest l ON d.id = l.id
"""

RESULT_DOCUMENTS_SQL = f"WITH {_UPDATES} SELECT id, cnt AS n, tick AS at FROM u"

BULK_UPSERT_SINK_SQL = f"""
WITH latest AS ({LATEST_UPDATE_PER_ID_SQL})
SELECT id,
       json_object('update', json_object('_index', 'payload_counts', '_id', id))::VARCHAR AS action_line,
       json_object('doc', json_object('cnt', cnt, 'updated_at', epoch_ms(tick)), 'doc_as_upsert', true)::VARCHAR AS doc_line
FROM latest
"""

RESET_ON_ZERO_SQL = f"""
WITH {_UPDATES},
seq AS (SELECT id, tick, cnt, lag(cnt) OVER (PARTITION BY id ORDER BY tick) AS prev FROM u)
SELECT id, tick, cnt FROM seq WHERE cnt <> 0 AND (prev IS NULL OR prev <> cnt)
"""

EXPIRE_IDLE_SQL = f"""
WITH {_UPDATES},
seq AS (
  SELECT id, tick, cnt, lag(cnt) OVER w AS prev, lag(tick) OVER w AS prev_tick, lead(tick) OVER w AS next_tick
  FROM u WINDOW w AS (PARTITION BY id ORDER BY tick)
)
SELECT id, tick, cnt FROM seq
WHERE cnt <> 0 AND (prev IS NULL OR prev = 0 OR tick > prev_tick + INTERVAL 14400 SECOND OR prev <> cnt)
UNION ALL
SELECT id, tick + INTERVAL 14400 SECOND, 0 FROM seq
WHERE cnt <> 0 AND (next_tick IS NULL OR next_tick > tick + INTERVAL 14400 SECOND)
"""

STORE_VALIDATION_SQL = """
WITH issues AS (
  SELECT id, cnt, updated_at, list_filter([
    CASE WHEN cnt IS NULL THEN 'null_cnt' END,
    CASE WHEN cnt < 0 THEN 'negative_cnt' END,
    CASE WHEN cnt = 0 THEN 'zero_cnt' END,
    CASE WHEN updated_at IS NULL THEN 'null_updated_at' END,
    CASE WHEN contains(id, chr(13)) OR contains(id, chr(10)) THEN 'id_line_break' END,
    CASE WHEN strlen(id) > 512 THEN 'id_over_512_bytes' END], lambda x: x IS NOT NULL) AS issues
  FROM result_docs
)
SELECT * FROM issues WHERE len(issues) > 0
"""

_WS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

UPDATE_VALIDATION_SQL = f"""
WITH g AS (SELECT id, tick, cnt, count(*)::BIGINT AS copies FROM doc_updates GROUP BY ALL),
c AS (SELECT *, count(*) OVER (PARTITION BY id, tick) AS counts FROM g),
issues AS (
  SELECT id, tick, cnt, copies, list_filter([
    CASE WHEN id = '' THEN 'empty_id' END,
    CASE WHEN id <> '' AND regexp_full_match(id, '{_WS}+') THEN 'blank_id' END,
    CASE WHEN cnt < 0 THEN 'negative_cnt' END,
    CASE WHEN copies > 1 THEN 'repeated' END,
    CASE WHEN counts > 1 THEN 'conflict' END], lambda x: x IS NOT NULL) AS issues
  FROM c
)
SELECT * FROM issues WHERE len(issues) > 0
"""

BULK_REQUEST_SIZES_SQL = """
SELECT request_id, count(*)::BIGINT AS items, count(*) FILTER (WHERE status IN (200, 201))::BIGINT AS ok_items,
       count(*) FILTER (WHERE status NOT IN (200, 201))::BIGINT AS failed_items, max(took_ms) AS took_ms,
       count(*) > 200 AS over_limit,
       min(item_seq) = 0 AND max(item_seq) = count(*) - 1 AND count(DISTINCT item_seq) = count(*) AS seq_ok
FROM bulk_items GROUP BY request_id
"""

WRITE_METRICS_SQL = """
WITH per AS (
  SELECT task_partition, batch_time, request_id, count(*) AS n,
         count(*) FILTER (WHERE status IN (200, 201)) AS ok, max(took_ms) AS took
  FROM bulk_items GROUP BY ALL
)
SELECT task_partition, batch_time, count(*)::BIGINT AS requests, sum(n)::BIGINT AS attempted,
       sum(ok)::BIGINT AS acknowledged, (sum(n) - sum(ok))::BIGINT AS failed, sum(took)::BIGINT AS elapsed_ms
FROM per GROUP BY ALL
"""

SINK_FAILURES_FINAL_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY sent_at DESC, attempt DESC, request_id DESC, item_seq DESC) AS back,
         count(*) FILTER (WHERE status NOT IN (200, 201)) OVER (PARTITION BY doc_id) AS failed_items
  FROM bulk_items
)
SELECT doc_id, status AS last_status, error_type AS last_error, sent_at AS last_sent_at,
       failed_items::BIGINT AS failed_items, status IN (429, 503) AS retryable
FROM ranked WHERE back = 1 AND status NOT IN (200, 201)
"""

SINK_ERROR_SUMMARY_SQL = """
SELECT make_timestamp((floor(epoch_us(sent_at) / 3600000000)::BIGINT) * 3600000000) AS hour, status,
       count(*)::BIGINT AS items, count(DISTINCT doc_id)::BIGINT AS docs, count(DISTINCT request_id)::BIGINT AS requests,
       count(*) FILTER (WHERE attempt > 1)::BIGINT AS retries
FROM bulk_items GROUP BY ALL
"""

INCREMENTAL_STORE_UPSERT_SQL = f"""
WITH {_UPDATES},
hourly AS (SELECT time_bucket(INTERVAL 1 HOUR, tick) AS hour, id, max_by(cnt, tick) AS cnt FROM u GROUP BY ALL),
seen AS (
  SELECT h.*, row_number() OVER w > 1 OR d.id IS NOT NULL AS found,
         CASE WHEN row_number() OVER w > 1 THEN lag(h.cnt) OVER w ELSE d.cnt END AS was
  FROM hourly h LEFT JOIN result_docs d ON d.id = h.id WINDOW w AS (PARTITION BY h.id ORDER BY h.hour)
),
hours AS (
  SELECT hour, count(*) AS written, count(*) FILTER (WHERE NOT found) AS inserted,
         count(*) FILTER (WHERE found AND was IS DISTINCT FROM cnt) AS changed, count(*) FILTER (WHERE found AND was = cnt) AS unchanged
  FROM seen GROUP BY hour
)
SELECT *, ((SELECT count(*) FROM result_docs) + sum(inserted) OVER (ORDER BY hour))::BIGINT AS store_docs FROM hours
"""

BULK_RETRY_REPLAY_SQL = """
WITH answers AS (
  SELECT *, lag(status) OVER w IN (429, 503) AS resend, row_number() OVER (PARTITION BY doc_id ORDER BY sent_at DESC, attempt DESC, request_id DESC, item_seq DESC) AS back
  FROM bulk_items WINDOW w AS (PARTITION BY doc_id ORDER BY sent_at, attempt, request_id, item_seq)
)
SELECT doc_id, count(*) AS answers, count(*) FILTER (WHERE resend) AS resends, max(status) FILTER (WHERE back = 1) AS last_status,
       CASE WHEN max(status) FILTER (WHERE back = 1) IN (200, 201) THEN 'delivered'
            WHEN max(status) FILTER (WHERE back = 1) IN (429, 503) THEN 'pending' ELSE 'rejected' END AS outcome
FROM answers GROUP BY doc_id
"""

FAILED_WRITE_REPAIR_SQL = f"""
WITH failed AS ({SINK_FAILURES_FINAL_SQL}),
newest AS (SELECT id, max_by(cnt, tick) AS cnt, max(tick) AS tick FROM doc_updates GROUP BY id)
SELECT doc_id, last_status, cnt, tick,
       CASE WHEN retryable AND cnt IS NOT NULL AND doc_id <> '' THEN 'resend' ELSE 'quarantine' END AS action
FROM failed LEFT JOIN newest ON id = doc_id
"""
