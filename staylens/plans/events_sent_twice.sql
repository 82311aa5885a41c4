-- An event repeats the one before it with the same content if it arrived at most a minute later.
WITH contents AS (
  SELECT event_id, received_at,
    DENSE_RANK() OVER (ORDER BY
      date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city,
      orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt,
      srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, is_booking, cnt,
      hotel_continent, hotel_country, hotel_market, hotel_cluster) AS content
  FROM tracked_events
), marked AS (
  SELECT *, received_at - LAG(received_at) OVER chain <= INTERVAL 60 SECOND AS repeats FROM contents
  WINDOW chain AS (PARTITION BY content ORDER BY received_at, event_id)
), named AS (
  SELECT *, LAST_VALUE(CASE WHEN repeats THEN NULL ELSE event_id END IGNORE NULLS) OVER (
    PARTITION BY content ORDER BY received_at, event_id) AS original_id
  FROM marked
)
SELECT event_id, original_id FROM named WHERE repeats
