-- All place levels, each by month and over all months.
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND TRY_CAST(date_time AS TIMESTAMP) IS NOT NULL THEN date_time[1:7] END AS month
  FROM stay_events
)
SELECT CASE GROUPING(hotel_continent, hotel_country, hotel_market)
    WHEN 7 THEN 'all' WHEN 3 THEN 'continent' WHEN 1 THEN 'country' ELSE 'market' END AS level,
  GROUPING(month) = 1 AS all_months, hotel_continent, hotel_country, hotel_market, month,
  COUNT(*) FILTER (WHERE is_booking = 0) AS searches, COUNT(*) FILTER (WHERE is_booking = 1) AS bookings,
  COUNT(DISTINCT user_id) AS users
FROM dated
GROUP BY GROUPING SETS (
  (), (month), (hotel_continent), (hotel_continent, month), (hotel_continent, hotel_country),
  (hotel_continent, hotel_country, month), (hotel_continent, hotel_country, hotel_market),
  (hotel_continent, hotel_country, hotel_market, month))
HAVING COUNT(*) > 0
