WITH one AS (SELECT msg_partition, msg_offset, min(published_at) AS published_at FROM keyed_messages GROUP BY ALL),
pairs AS (SELECT *, lag(msg_offset) OVER w AS before, lag(published_at) OVER w AS before_at FROM one WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)),
days AS (
  SELECT msg_partition, msg_offset - before - 1 AS lost,
         unnest(generate_series(least(before_at, published_at)::DATE, greatest(before_at, published_at)::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM pairs WHERE msg_offset > before + 1)
SELECT msg_key AS device_sn, day, count(*) AS lost_ranges, sum(lost)::BIGINT AS lost_messages
FROM (SELECT DISTINCT msg_partition, msg_key FROM keyed_messages) JOIN days USING (msg_partition) GROUP BY ALL
