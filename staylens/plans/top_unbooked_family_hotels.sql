-- Top 3 hotel keys for unbooked searches with children.
SELECT hotel_continent, hotel_country, hotel_market, COUNT(*) AS count
FROM stay_events
WHERE srch_children_cnt > 0 AND is_booking = 0
GROUP BY hotel_continent, hotel_country, hotel_market
ORDER BY count DESC, hotel_continent ASC NULLS LAST, hotel_country ASC NULLS LAST, hotel_market ASC NULLS LAST
LIMIT 3
