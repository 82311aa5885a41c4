-- Per hotel key, the three report measures side by side.
SELECT * FROM (
  SELECT hotel_continent, hotel_country, hotel_market,
         COUNT(*) FILTER (WHERE TRY_CAST(regexp_extract(srch_adults_cnt, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) = 2) AS couples,
         COUNT(*) FILTER (WHERE srch_children_cnt > 0 AND is_booking = 0) AS unbooked_family,
         COUNT(*) FILTER (WHERE is_booking = 1 AND user_location_country = hotel_country) AS domestic_booked
  FROM stay_events
  GROUP BY hotel_continent, hotel_country, hotel_market
) WHERE couples > 0 OR unbooked_family > 0 OR domestic_booked > 0
