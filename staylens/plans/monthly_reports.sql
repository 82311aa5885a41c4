-- The three reports for each calendar month of event time.
WITH report_rows AS (
  SELECT month, 'couples' AS report, hotel_continent, hotel_country, hotel_market,
         CAST(NULL AS INTEGER) AS user_location_country, COUNT(*) AS count
  FROM (SELECT *, substr(date_time, 1, 7) AS month FROM stay_events WHERE regexp_matches(date_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')) WHERE TRY_CAST(regexp_extract(srch_adults_cnt, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) = 2
  GROUP BY month, hotel_continent, hotel_country, hotel_market
  UNION ALL
  SELECT month, 'domestic', CAST(NULL AS INTEGER), hotel_country, CAST(NULL AS INTEGER), hotel_country, COUNT(*)
  FROM (SELECT *, substr(date_time, 1, 7) AS month FROM stay_events WHERE regexp_matches(date_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')) WHERE is_booking = 1 AND user_location_country = hotel_country
  GROUP BY month, hotel_country
  UNION ALL
  SELECT month, 'family', hotel_continent, hotel_country, hotel_market, CAST(NULL AS INTEGER), COUNT(*)
  FROM (SELECT *, substr(date_time, 1, 7) AS month FROM stay_events WHERE regexp_matches(date_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')) WHERE srch_children_cnt > 0 AND is_booking = 0
  GROUP BY month, hotel_continent, hotel_country, hotel_market
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month, report ORDER BY count DESC, hotel_continent ASC NULLS LAST,
                                    hotel_country ASC NULLS LAST, hotel_market ASC NULLS LAST) AS INTEGER) AS rank
  FROM report_rows
)
SELECT month, report, rank, hotel_continent, hotel_country, hotel_market, user_location_country, count
FROM ranked
WHERE rank <= CASE report WHEN 'domestic' THEN 1 ELSE 3 END
