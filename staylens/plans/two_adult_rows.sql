-- Rows whose adult-count text reads as exactly two.
SELECT * FROM stay_events WHERE TRY_CAST(regexp_extract(srch_adults_cnt, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) = 2
