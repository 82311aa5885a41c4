-- The three reports of each event day over rows that arrive within 30 days, with early arrivals ranked apart.
WITH timed AS (
  SELECT *, received_at - TRY_CAST(date_time AS TIMESTAMP) AS delay, substr(date_time, 1, 10) AS day
  FROM tracked_events
  WHERE regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), counted AS (
  SELECT *, epoch_us(delay) <= 86400000000 AS early FROM timed
  WHERE epoch_us(delay) BETWEEN 0 AND 30 * 86400000000
), report_rows AS (
  SELECT day, early, 'couples' AS report, hotel_continent AS c, hotel_country AS n, hotel_market AS m, NULL::INTEGER AS u
  FROM counted WHERE TRY_CAST(regexp_extract(srch_adults_cnt, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) = 2
  UNION ALL
  SELECT day, early, 'family', hotel_continent, hotel_country, hotel_market, NULL
  FROM counted WHERE srch_children_cnt > 0 AND is_booking = 0
  UNION ALL
  SELECT day, early, 'domestic', NULL, hotel_country, NULL, hotel_country
  FROM counted WHERE is_booking = 1 AND user_location_country = hotel_country
), groups AS (
  SELECT day, report, c, n, m, u, COUNT(*) AS cnt, COUNT(*) FILTER (WHERE early) AS early_count
  FROM report_rows GROUP BY ALL
)
SELECT day, report,
  row_number() OVER (PARTITION BY day, report ORDER BY cnt DESC, c NULLS LAST, n NULLS LAST, m NULLS LAST)::INTEGER AS rank,
  c AS hotel_continent, n AS hotel_country, m AS hotel_market, u AS user_location_country, cnt AS count, early_count,
  CASE WHEN early_count > 0 THEN row_number() OVER (
    PARTITION BY day, report ORDER BY early_count DESC, c NULLS LAST, n NULLS LAST, m NULLS LAST)::INTEGER END AS early_rank
FROM groups QUALIFY rank <= CASE report WHEN 'domestic' THEN 1 ELSE 3 END
