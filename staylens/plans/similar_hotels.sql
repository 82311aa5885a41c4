-- Per hotel key, the five others with the largest share of common users.
WITH visits AS (
  SELECT DISTINCT user_id, hotel_continent AS c, hotel_country AS n, hotel_market AS m FROM stay_events
  WHERE user_id IS NOT NULL AND hotel_continent IS NOT NULL AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL
), users AS (
  SELECT c, n, m, COUNT(*) AS users FROM visits GROUP BY c, n, m
), common AS (
  SELECT a.c, a.n, a.m, b.c AS c2, b.n AS n2, b.m AS m2, COUNT(*) AS common_users
  FROM visits a JOIN visits b ON a.user_id = b.user_id AND (a.c, a.n, a.m) <> (b.c, b.n, b.m)
  GROUP BY ALL HAVING COUNT(*) >= 2
), scored AS (
  SELECT common.*, common_users / (u.users + p.users - common_users) AS similarity
  FROM common JOIN users u USING (c, n, m) JOIN users p ON (p.c, p.n, p.m) = (c2, n2, m2)
)
SELECT c AS hotel_continent, n AS hotel_country, m AS hotel_market,
  row_number() OVER (PARTITION BY c, n, m ORDER BY similarity DESC, c2, n2, m2) AS rank,
  c2 AS similar_continent, n2 AS similar_country, m2 AS similar_market, common_users, similarity
FROM scored QUALIFY rank <= 5
