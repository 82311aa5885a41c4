WITH stays AS (
    SELECT hotel_continent, hotel_country, hotel_market, srch_rm_cnt,
        CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(srch_ci AS DATE) END AS arrival,
        CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(srch_co AS DATE) END AS departure
    FROM stay_events WHERE is_booking = 1 AND srch_rm_cnt > 0
), nights AS (
    SELECT *, CAST(unnest(range(arrival, departure, INTERVAL 1 DAY)) AS DATE) AS night FROM stays WHERE departure > arrival
)
SELECT hotel_continent, hotel_country, hotel_market, night, count(*) AS stays, CAST(sum(srch_rm_cnt) AS BIGINT) AS rooms
FROM nights GROUP BY ALL
