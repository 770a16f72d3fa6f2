"""Expected-result SQL (DuckDB) for the profile queries."""

PROFILE_RESOLUTION_SQL = """
WITH p AS (
  SELECT *, coalesce(window_s, 60) AS w, coalesce(slide_s, 1) AS s FROM job_profiles
)
SELECT profile, coalesce(batch_s, 1)::INTEGER AS batch_s, w::INTEGER AS window_s, s::INTEGER AS slide_s,
       coalesce(partitions, 1)::INTEGER AS partitions, (2 * w)::INTEGER AS ttl_s,
       coalesce(count_field, 'cnt') AS count_field, coalesce(date_field, 'updated_at') AS date_field,
       CASE WHEN debug THEN 'feed' ELSE 'kafka' END AS source,
       result_index IS NULL OR result_index = '' AS index_missing,
       w % s = 0 AS slide_divides_window, s > w AS slide_gt_window,
       ceil(w / s)::INTEGER AS windows_per_record
FROM p
"""

PROFILE_TOPICS_SQL = """
WITH parts AS (
  SELECT profile, trim(unnest(string_split(topics, ','))) AS topic, generate_subscripts(string_split(topics, ','), 1) AS i
  FROM job_profiles
),
firsts AS (SELECT profile, topic, min(i) AS first_i FROM parts WHERE topic <> '' GROUP BY ALL)
SELECT profile, topic, row_number() OVER (PARTITION BY profile ORDER BY first_i)::INTEGER AS position FROM firsts
"""

# Each profile's records with its window, slide and idle timeout as columns,
# then the same brute-force change log as the counting queries: range counts
# at every enter and leave tick, zeros cancelled by an entry within the TTL,
# (only by a record that is counted at some tick), and rows equal to the
# previous kept row dropped.
PROFILE_BACKFILL_SQL = """
WITH prof AS (
  SELECT profile, coalesce(window_s, 60)::BIGINT * 1000000 AS w, coalesce(slide_s, 1)::BIGINT * 1000000 AS s,
         debug, list_transform(string_split(topics, ','), lambda x: trim(x)) AS topic_list
  FROM job_profiles
),
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, decode(value) AS payload, epoch_us("timestamp") AS ts
  FROM kafka_records
),
r AS (
  SELECT p.profile, p.w, p.s, floor(2 * p.w / p.s)::BIGINT * p.s AS ttl, k.payload AS key, k.ts
  FROM prof p JOIN rec k ON NOT p.debug AND list_contains(p.topic_list, k.topic)
  WHERE k.payload IS NOT NULL AND k.payload <> ''
  UNION ALL
  SELECT p.profile, p.w, p.s, floor(2 * p.w / p.s)::BIGINT * p.s, f.value, epoch_us(f.arrival_ts)
  FROM prof p JOIN feed_lines f ON p.debug AND f.value <> ''
),
cand AS (
  SELECT DISTINCT profile, key, w, s, ttl, tick FROM (
    SELECT profile, key, w, s, ttl, (floor(ts / s)::BIGINT + 1) * s AS tick FROM r
    UNION ALL
    SELECT profile, key, w, s, ttl, (floor((ts + w) / s)::BIGINT + 1) * s FROM r)
),
counted AS (
  SELECT c.profile, c.key, c.tick, c.s, c.ttl,
         count(*) FILTER (WHERE r.ts >= c.tick - c.w AND r.ts < c.tick)::BIGINT AS cnt,
         count(*) FILTER (WHERE r.ts >= c.tick - c.s - c.w AND r.ts < c.tick - c.s)::BIGINT AS before
  FROM cand c JOIN r ON r.profile = c.profile AND r.key = c.key AND r.ts >= c.tick - c.s - c.w AND r.ts < c.tick
  GROUP BY ALL
),
moves AS (SELECT * FROM counted WHERE cnt <> before),
kept AS (
  SELECT m.* FROM moves m
  WHERE m.cnt > 0 OR NOT EXISTS (
    SELECT 1 FROM r WHERE r.profile = m.profile AND r.key = m.key
      AND (floor(r.ts / r.s)::BIGINT + 1) * r.s > m.tick
      AND (floor(r.ts / r.s)::BIGINT + 1) * r.s <= m.tick + m.ttl
      AND floor((r.ts + r.w) / r.s) > floor(r.ts / r.s))
),
seq AS (SELECT *, lag(cnt) OVER (PARTITION BY profile, key ORDER BY tick) AS prev FROM kept)
SELECT profile, key, make_timestamp(CASE WHEN cnt = 0 THEN tick + ttl ELSE tick END) AS tick, cnt
FROM seq WHERE prev IS NULL OR prev <> cnt
"""
