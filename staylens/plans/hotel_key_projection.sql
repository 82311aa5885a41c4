-- The hotel key of every event row.
SELECT hotel_continent, hotel_country, hotel_market FROM stay_events
