-- Hotel markets whose rows disagree on the continent.
SELECT hotel_country, hotel_market,
       list_sort(list(DISTINCT hotel_continent)) AS continents, COUNT(*) AS rows
FROM stay_events
WHERE hotel_continent IS NOT NULL AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL
GROUP BY hotel_country, hotel_market
HAVING COUNT(DISTINCT hotel_continent) > 1
