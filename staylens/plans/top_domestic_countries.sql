-- The country with the most domestic bookings.
SELECT hotel_country, hotel_country AS user_location_country, COUNT(*) AS count
FROM stay_events
WHERE is_booking = 1 AND user_location_country = hotel_country
GROUP BY hotel_country
ORDER BY count DESC, hotel_country ASC
LIMIT 1
