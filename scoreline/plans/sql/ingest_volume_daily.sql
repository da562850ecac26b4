-- Ingest notices and rows per table and UTC day.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, value
  FROM notice_messages WHERE starts_with(topic, 'ingest.')
), t AS (
  SELECT substr(topic, 8) AS table_name, CAST(timestamp AS DATE) AS day,
         regexp_replace(decode(value), '^\s+|\s+$', '', 'g') AS v
  FROM m
)
SELECT table_name, day, count(*) AS notices,
       coalesce(sum(CASE WHEN regexp_full_match(v, '[+-]?[0-9]{1,18}') THEN CAST(v AS BIGINT) END), 0) AS rows_ingested
FROM t GROUP BY table_name, day
