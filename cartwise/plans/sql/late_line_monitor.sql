WITH x AS (
  SELECT day,
         (epoch_us(loaded_at) - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_days(day))) / 3600000000.0 AS delay
  FROM basket_lines WHERE day IS NOT NULL)
SELECT day, count(*) AS total_lines, count(*) FILTER (WHERE delay > 48) AS late_lines, max(delay) AS max_delay_hours
FROM x GROUP BY day
