-- Rows whose user is located in the hotel's country.
SELECT * FROM stay_events WHERE user_location_country = hotel_country
