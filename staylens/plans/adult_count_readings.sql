-- How each distinct adult-count text reads, with its row count.
SELECT srch_adults_cnt, TRY_CAST(regexp_extract(srch_adults_cnt, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS adults, COUNT(*) AS rows
FROM stay_events GROUP BY srch_adults_cnt
