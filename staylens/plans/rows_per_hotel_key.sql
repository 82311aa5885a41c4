-- Event rows per hotel key.
SELECT hotel_continent, hotel_country, hotel_market, COUNT(*) AS count
FROM stay_events
GROUP BY hotel_continent, hotel_country, hotel_market
