-- Count, mean, population standard deviation and gain over 5895.543 us per stage.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value
  FROM notice_messages WHERE topic IN ('scores.refreshed', 'cache.refreshed')
), t AS (
  SELECT split_part(topic, '.', 1) AS stage, regexp_replace(decode(value), '^\s+|\s+$', '', 'g') AS v FROM m
), d AS (
  SELECT stage, CAST(v AS BIGINT) AS duration_us FROM t WHERE regexp_full_match(v, '[+-]?[0-9]{1,18}')
)
SELECT stage, count(*) AS n, avg(duration_us) AS mean_us, stddev_pop(duration_us) AS std_us,
       5895.543 / avg(duration_us) AS gain
FROM d GROUP BY stage
