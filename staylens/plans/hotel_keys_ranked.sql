-- Every hotel key ranked by its rows.
SELECT CAST(row_number() OVER (ORDER BY count DESC, hotel_continent ASC NULLS LAST,
                               hotel_country ASC NULLS LAST, hotel_market ASC NULLS LAST) AS INTEGER) AS rank,
       hotel_continent, hotel_country, hotel_market, count
FROM (SELECT hotel_continent, hotel_country, hotel_market, COUNT(*) AS count
      FROM stay_events GROUP BY hotel_continent, hotel_country, hotel_market)
