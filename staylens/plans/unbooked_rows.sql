-- Search rows that were not bookings.
SELECT * FROM stay_events WHERE is_booking = 0
