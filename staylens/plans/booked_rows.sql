-- Booking rows.
SELECT * FROM stay_events WHERE is_booking = 1
