-- Bookings of the search's hotel key that had arrived at its event time.
WITH searches AS (
  SELECT *, TRY_CAST(date_time AS TIMESTAMP) AS t FROM tracked_events
  WHERE is_booking = 0 AND regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT s.event_id, s.hotel_continent, s.hotel_country, s.hotel_market, COUNT(b.event_id) AS known_bookings,
  ARG_MAX(b.event_id, (b.received_at, b.event_id)) AS last_booking
FROM searches s
LEFT JOIN tracked_events b ON b.is_booking = 1 AND b.received_at <= s.t
  AND b.hotel_continent = s.hotel_continent AND b.hotel_country = s.hotel_country AND b.hotel_market = s.hotel_market
WHERE s.t IS NOT NULL
  AND s.hotel_continent IS NOT NULL AND s.hotel_country IS NOT NULL AND s.hotel_market IS NOT NULL
GROUP BY s.event_id, s.hotel_continent, s.hotel_country, s.hotel_market
