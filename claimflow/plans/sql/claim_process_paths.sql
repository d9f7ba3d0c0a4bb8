-- claim_process_paths
WITH steps AS (
  SELECT DISTINCT claim_id, event_id, event_time,
         event_type || CASE WHEN event_type = 'decided' THEN ':' || claim_status ELSE '' END AS step
  FROM claim_events
),
paths AS (
  SELECT string_agg(step, ' > ' ORDER BY event_time, event_id) AS path,
         epoch_us(max(event_time)) - epoch_us(min(event_time)) AS micros
  FROM steps GROUP BY claim_id
)
SELECT path, count(*) AS claims, CAST(median(micros) AS DOUBLE) / 1000000 AS median_seconds FROM paths GROUP BY path
