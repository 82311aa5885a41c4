-- Each user's events cut where more than 30 minutes pass without one.
WITH timed AS (
  SELECT *, TRY_CAST(date_time AS TIMESTAMP) AS t FROM tracked_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), marked AS (
  SELECT *, t - LAG(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 1800 SECOND AS starts
  FROM timed WHERE t IS NOT NULL
), numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY t) AS session FROM marked
)
SELECT user_id, MIN(date_time) AS session_start, MAX(date_time) AS session_end, COUNT(*) AS events,
  COUNT(*) FILTER (WHERE is_booking = 0) AS searches, COUNT(*) FILTER (WHERE is_booking = 1) AS bookings,
  COUNT(*) FILTER (WHERE is_booking = 1) / NULLIF(COUNT(*) FILTER (WHERE is_booking IN (0, 1)), 0) AS booking_rate
FROM numbered GROUP BY user_id, session
