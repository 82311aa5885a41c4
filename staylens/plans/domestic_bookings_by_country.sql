-- Domestic bookings for every country.
SELECT hotel_country, hotel_country AS user_location_country, COUNT(*) AS count
FROM stay_events
WHERE is_booking = 1 AND user_location_country = hotel_country
GROUP BY hotel_country
