-- Rows kept by each report condition.
SELECT 'two_adults' AS condition, COUNT(*) FILTER (WHERE TRY_CAST(regexp_extract(srch_adults_cnt, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) = 2) AS rows FROM stay_events
UNION ALL SELECT 'domestic', COUNT(*) FILTER (WHERE user_location_country = hotel_country) FROM stay_events
UNION ALL SELECT 'booked', COUNT(*) FILTER (WHERE is_booking = 1) FROM stay_events
UNION ALL SELECT 'with_children', COUNT(*) FILTER (WHERE srch_children_cnt > 0) FROM stay_events
UNION ALL SELECT 'not_booked', COUNT(*) FILTER (WHERE is_booking = 0) FROM stay_events
UNION ALL SELECT 'children_not_booked', COUNT(*) FILTER (WHERE srch_children_cnt > 0 AND is_booking = 0) FROM stay_events
