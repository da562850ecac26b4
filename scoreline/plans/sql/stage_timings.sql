-- Execution-time notices, once per (topic, partition, offset), with durations in microseconds.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, value
  FROM notice_messages WHERE topic IN ('scores.refreshed', 'cache.refreshed')
), t AS (
  SELECT split_part(topic, '.', 1) AS stage, partition, "offset", timestamp,
         regexp_replace(decode(value), '^\s+|\s+$', '', 'g') AS v
  FROM m
)
SELECT stage, partition, "offset", timestamp,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]{1,18}') THEN CAST(v AS BIGINT) END AS duration_us
FROM t
