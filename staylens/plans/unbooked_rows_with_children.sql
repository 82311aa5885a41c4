-- Rows with children that were not bookings.
SELECT * FROM stay_events WHERE srch_children_cnt > 0 AND is_booking = 0
