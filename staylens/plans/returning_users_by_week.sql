-- Users by the week of their first event, in every week in which they were seen.
WITH timed AS (
  SELECT user_id, CAST(date_trunc('week', TRY_CAST(date_time AS TIMESTAMP)) AS DATE) AS week, is_booking = 1 AS booked
  FROM stay_events
  WHERE user_id IS NOT NULL AND TRY_CAST(date_time AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), cohorts AS (
  SELECT *, MIN(week) OVER (PARTITION BY user_id) AS first_week FROM timed
)
SELECT first_week, week, COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT user_id) FILTER (WHERE booked) AS bookers
FROM cohorts GROUP BY first_week, week
