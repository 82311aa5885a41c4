-- Searches, bookings and booking rate per hotel key.
SELECT hotel_continent, hotel_country, hotel_market,
       COUNT(*) FILTER (WHERE is_booking = 0) AS searches,
       COUNT(*) FILTER (WHERE is_booking = 1) AS bookings,
       CASE WHEN COUNT(*) FILTER (WHERE is_booking IN (0, 1)) > 0
            THEN COUNT(*) FILTER (WHERE is_booking = 1) / COUNT(*) FILTER (WHERE is_booking IN (0, 1)) END
            AS booking_rate
FROM stay_events
GROUP BY hotel_continent, hotel_country, hotel_market
