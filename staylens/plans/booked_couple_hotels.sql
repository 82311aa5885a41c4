-- Top 3 hotel keys by two-adult bookings.
SELECT hotel_continent, hotel_country, hotel_market, COUNT(*) AS count
FROM stay_events
WHERE TRY_CAST(regexp_extract(srch_adults_cnt, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) = 2 AND is_booking = 1
GROUP BY hotel_continent, hotel_country, hotel_market
ORDER BY count DESC, hotel_continent ASC NULLS LAST, hotel_country ASC NULLS LAST, hotel_market ASC NULLS LAST
LIMIT 3
