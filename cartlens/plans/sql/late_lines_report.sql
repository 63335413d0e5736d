WITH d AS (
  SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
         epoch_us((ingested_at AT TIME ZONE 'UTC') - order_timestamp) AS delay_us
  FROM order_lines WHERE order_timestamp IS NOT NULL)
SELECT ingest_date, count(*) AS lines, count(*) FILTER (WHERE delay_us > 86400000000) AS late_lines,
       max(delay_us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY ingest_date
