-- The searches between one booking and the next of a user and hotel key.
WITH timed AS (
  SELECT * FROM tracked_events
  WHERE regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND TRY_CAST(date_time AS TIMESTAMP) IS NOT NULL AND user_id IS NOT NULL
    AND hotel_continent IS NOT NULL AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL
), numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE is_booking = 1) OVER (
    PARTITION BY user_id, hotel_continent, hotel_country, hotel_market ORDER BY date_time, event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW) AS path
  FROM timed
)
SELECT MAX(event_id) FILTER (WHERE is_booking = 1) AS event_id,
  user_id, hotel_continent, hotel_country, hotel_market,
  COUNT(*) FILTER (WHERE is_booking = 0) AS searches,
  MIN(date_time) FILTER (WHERE is_booking = 0) AS first_search,
  (array_agg(channel ORDER BY date_time, event_id) FILTER (WHERE is_booking = 0))[1] AS first_channel
FROM numbered GROUP BY user_id, hotel_continent, hotel_country, hotel_market, path
HAVING COUNT(*) FILTER (WHERE is_booking = 1) > 0
