"""Learning from the log: which searches become bookings, and which hotel clusters.

Both models train on events dated before a cut-off day and are scored on events
from that day on, so the evaluation never looks at the future. Training,
scoring and scoring metrics all run as Spark jobs; only fixed-size model tables
(a weight per feature value, five-cluster lists) are fetched to Spark's driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import adult_count, event_date_text
from staylens.operators import ranking_order

# First day of the evaluation period; earlier events are for training.
DEFAULT_CUTOFF = "2014-09-01"

# Scores are rounded to this many decimals. They lie within a few units of 0, so
# the AUC is computed over some 10^5 distinct scores at most, whatever the input.
SCORE_DECIMALS = 4

# Clusters proposed per booking, and the weight of a booking against a search
# when counting how often a cluster follows a destination.
PROPOSALS = 5
BOOKING_WEIGHT = 4.0

# Prior strength when turning per-value booking counts into log-odds weights.
SMOOTHING = 20.0

# Scores are put on levels to read off booking rates: a tenth apart, up to 5 either way.
LEVELS_PER_UNIT = 10
MAX_LEVEL = 5.0


def _split(dated: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    return dated.where(F.col("day") < cutoff), dated.where(F.col("day") >= cutoff)


def _booking_features(events: DataFrame, *kept: str) -> DataFrame:
    """Discrete search features (small integers), with ``day``, ``label`` and the ``kept`` columns.

    Every feature is a bounded code, so the model below has a bounded number of
    weights: counts are clipped, lead time and distance are bucketed on a log
    scale, and NULL gets its own code.
    """
    day = F.try_to_date(F.col("day"), "yyyy-MM-dd")
    check_in = F.try_to_date(F.col("srch_ci"), "yyyy-MM-dd")
    check_out = F.try_to_date(F.col("srch_co"), "yyyy-MM-dd")

    def code(value: Column, low: int, high: int) -> Column:
        known = F.least(F.greatest(value.cast("int"), F.lit(low)), F.lit(high))
        return F.when(value.isNull(), F.lit(low - 1)).otherwise(known)

    def log_bucket(value: Column, high: int) -> Column:
        return code(F.when(value.isNotNull(), F.floor(F.log2(F.greatest(value, F.lit(0)) + 1))), 0, high)

    features = {
        "is_package": code(F.col("is_package"), 0, 1),
        "is_mobile": code(F.col("is_mobile"), 0, 1),
        "channel": code(F.col("channel"), 0, 15),
        "posa_continent": code(F.col("posa_continent"), 0, 7),
        "destination_type": code(F.col("srch_destination_type_id"), 0, 15),
        "rooms": code(F.col("srch_rm_cnt"), 0, 5),
        "children": code(F.col("srch_children_cnt"), 0, 5),
        "adults": code(adult_count(), 0, 6),
        "lead": log_bucket(F.datediff(check_in, day), 10),
        "stay": code(F.datediff(check_out, check_in), 0, 15),
        "distance": log_bucket(F.col("orig_destination_distance"), 15),
        "domestic": code((F.col("user_location_country") == F.col("hotel_country")).cast("int"), 0, 1),
    }
    label = F.col("is_booking").cast("int").alias("label")
    return events.select(*kept, "day", label, *[value.alias(name) for name, value in features.items()])


def exact_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Probability that a random positive outscores a random negative; ties count half.

    Rows are first counted per distinct score (a bounded set), then the
    negatives below each score are accumulated in score order.
    """
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    below = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    with_below = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    totals = with_below.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("wins"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
    )
    return totals.select(
        F.coalesce(F.col("pos"), F.lit(0)).alias("pos"),
        F.coalesce(F.col("neg"), F.lit(0)).alias("neg"),
        (F.col("wins") / (F.col("pos").cast("double") * F.col("neg"))).alias("auc"),
    )


def _booking_score(train: DataFrame) -> tuple[Column, int]:
    """The sum of a row's feature weights, learned from ``train``, and the number of rows learned from."""
    names = [c for c in train.columns if c not in {"day", "label"}]
    pairs = train.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in names])).alias("fv"),
    )
    stats = pairs.groupBy("fv.feature", "fv.value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").alias("bookings")
    )
    counts = stats.collect()
    # Every training row has one value of each feature, so any feature's counts give the totals.
    one_feature = [row for row in counts if row["feature"] == names[0]]
    train_rows = sum(row["rows"] for row in one_feature)
    weights = _log_odds_weights(counts, train_rows, sum(row["bookings"] for row in one_feature))

    score = F.lit(0.0)
    for name in names:
        table = weights.get(name, {})
        if table:
            lookup = F.create_map(*[F.lit(x) for pair in sorted(table.items()) for x in pair])
            score = score + F.coalesce(lookup[F.col(name)], F.lit(0.0))
    return score, train_rows


def booking_propensity(events: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Train a booking model on older events and report its AUC on later ones.

    Labelled rows have a booking flag of exactly 0 or 1 and an event time that
    starts with a date. The model is a smoothed naive Bayes over discrete search
    features (package, device, channel, point of sale, destination type, rooms,
    party, lead time, stay length, distance, domestic): one aggregation counts
    bookings per (feature, value) in training, each value gets the log-odds of
    its booking rate against the overall rate, and a row's score is the sum of
    its values' weights. The booking flag, the hotel cluster and ``cnt`` are
    never features. The weight table has one entry per feature value, a bounded
    set, and is inlined into the scoring expression, so scoring is one pass with
    no join. Returns one row: train_rows, test_rows, auc.
    """
    labelled = events.where(F.col("is_booking").isin(0, 1)).withColumn("day", event_date_text())
    labelled = labelled.where(F.col("day").isNotNull())
    train, test = _split(_booking_features(labelled), cutoff)
    score, train_rows = _booking_score(train)
    scored = test.select(F.round(score, SCORE_DECIMALS).alias("score"), "label")
    return exact_auc(scored).select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        (F.col("pos") + F.col("neg")).cast("bigint").alias("test_rows"),
        "auc",
    )


def _log_odds_weights(stats: list, rows: int, bookings: int) -> dict[str, dict[int, float]]:
    """Per feature value, the smoothed log-odds of booking minus the overall log-odds."""
    if rows == 0:
        return {}
    prior = (bookings + 1.0) / (rows + 2.0)
    base = math.log(prior / (1.0 - prior))
    weights: dict[str, dict[int, float]] = {}
    for row in stats:
        rate = (row["bookings"] + SMOOTHING * prior) / (row["rows"] + SMOOTHING)
        weights.setdefault(row["feature"], {})[row["value"]] = math.log(rate / (1.0 - rate)) - base
    return weights


def _top_clusters(weights: DataFrame, by: list[str], k: int) -> DataFrame:
    """Per ``by`` group, its ``k`` heaviest clusters as an ordered array."""
    window = Window.partitionBy(*by).orderBy(F.col("weight").desc(), F.col("hotel_cluster").asc())
    ranked = weights.withColumn("position", F.row_number().over(window)).where(F.col("position") <= k)
    collected = ranked.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("position", "hotel_cluster"))).alias("ranked")
    )
    return collected.select(*by, F.col("ranked.hotel_cluster").alias("clusters"))


def _average_precision(proposals: Column, truth: Column) -> Column:
    position = F.array_position(proposals, truth)
    return F.when(position > 0, 1.0 / position).otherwise(F.lit(0.0))


def hotel_cluster_top5(events: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Propose five hotel clusters per later booking from earlier search popularity.

    Training rows (dated before ``cutoff``, cluster known, booked or not) weigh
    each (destination, cluster) and (market, cluster) pair, a booking counting
    ``BOOKING_WEIGHT`` times a search. A test booking gets its destination's top
    clusters, topped up from its market's and then from the overall list, five
    distinct in all. Returns test_rows, map5 and baseline_map5, the latter
    proposing the five most frequent training clusters to everyone.

    The log is read once, into a table of counts per (destination, market,
    cluster), which is checkpointed. Everything else comes from that table, so a
    market that holds much of the log is no more work than another.
    """
    dated = events.withColumn("day", event_date_text()).where(F.col("day").isNotNull())
    older, booked = F.col("day") < cutoff, F.coalesce(F.col("is_booking") == 1, F.lit(False))
    counts = (
        dated.where(F.col("hotel_cluster").isNotNull())
        .groupBy("srch_destination_id", "hotel_market", "hotel_cluster")
        .agg(
            F.count_if(older).alias("rows"),
            F.sum(F.when(older, F.when(booked, BOOKING_WEIGHT).otherwise(1.0))).alias("w"),
            F.count_if(~older & booked).alias("tests"),
        )
        .checkpoint(eager=True)
    )
    train, test = counts.where("rows > 0"), counts.where("tests > 0")

    def popularity(by: list[str]) -> DataFrame:
        keyed = train.where(F.col(by[0]).isNotNull()) if by else train
        return keyed.groupBy(*by, "hotel_cluster").agg(F.sum("w").alias("weight"))

    by_destination = _top_clusters(popularity(["srch_destination_id"]), ["srch_destination_id"], PROPOSALS)
    by_market = _top_clusters(popularity(["hotel_market"]), ["hotel_market"], PROPOSALS)
    # The two five-cluster lists shared by every row are tiny and fixed in size,
    # so they are fetched once and inlined as literal arrays.
    overall_rows = popularity([]).orderBy(F.col("weight").desc(), "hotel_cluster").limit(PROPOSALS)
    overall = _literal_clusters([r["hotel_cluster"] for r in overall_rows.collect()])
    frequent_rows = (
        train.groupBy("hotel_cluster")
        .agg(F.sum("rows").alias("count"))
        .orderBy(*ranking_order(["hotel_cluster"]))
        .limit(PROPOSALS)
    )
    baseline = _literal_clusters([r["hotel_cluster"] for r in frequent_rows.collect()])

    pairs = test.select("srch_destination_id", "hotel_market").distinct()
    proposals = (
        pairs.join(by_destination, "srch_destination_id", "left")
        .withColumnRenamed("clusters", "from_destination")
        .join(by_market, "hotel_market", "left")
        .withColumnRenamed("clusters", "from_market")
        .select(
            "srch_destination_id",
            "hotel_market",
            F.slice(
                F.array_distinct(
                    F.concat(
                        F.coalesce("from_destination", F.array().cast("array<int>")),
                        F.coalesce("from_market", F.array().cast("array<int>")),
                        overall,
                    )
                ),
                1,
                PROPOSALS,
            ).alias("proposed"),
        )
    )
    same_pair = test["srch_destination_id"].eqNullSafe(proposals["srch_destination_id"]) & test[
        "hotel_market"
    ].eqNullSafe(proposals["hotel_market"])
    scored = test.join(proposals, same_pair, "left")
    def mean_precision(clusters: Column) -> Column:
        total = F.sum(F.col("tests") * _average_precision(clusters, test["hotel_cluster"]))
        return F.coalesce(total / F.sum("tests"), F.lit(0.0))

    return scored.agg(
        F.coalesce(F.sum("tests"), F.lit(0)).alias("test_rows"),
        mean_precision(F.col("proposed")).alias("map5"),
        mean_precision(baseline).alias("baseline_map5"),
    )


def _literal_clusters(clusters: list[int]) -> Column:
    return F.array(*[F.lit(c) for c in clusters]).cast("array<int>")


def score_searches(history: DataFrame, searches: DataFrame) -> DataFrame:
    """Per search, its chance of a booking and five hotel clusters, likeliest first.

    Both are learned from ``history`` alone. The chance is the booking rate of past
    rows whose feature weights add up to about the same. Clusters are those most
    seen for the search's destination, then for its market, then overall, and the
    codes from 0 up where the history knows fewer than five.
    """
    labelled = history.where(F.col("is_booking").isin(0, 1)).withColumn("day", event_date_text())
    train = _booking_features(labelled)
    score, _ = _booking_score(train)

    def level(score: Column) -> Column:
        return F.round(F.least(F.greatest(score, F.lit(-MAX_LEVEL)), F.lit(MAX_LEVEL)) * LEVELS_PER_UNIT).cast("int")

    per_level = train.groupBy(level(score).alias("level")).agg(F.count("*").alias("rows"), F.sum("label").alias("bookings")).collect()
    overall_rate = (sum(r["bookings"] for r in per_level) + 1) / (sum(r["rows"] for r in per_level) + 2)
    chance = F.lit(overall_rate)
    if per_level:
        rates = {r["level"]: (r["bookings"] + SMOOTHING * overall_rate) / (r["rows"] + SMOOTHING) for r in per_level}
        lookup = F.create_map(*[F.lit(x) for pair in sorted(rates.items()) for x in pair])
        chance = F.coalesce(lookup[level(score)], chance)

    weight = F.when(F.col("is_booking") == 1, BOOKING_WEIGHT).otherwise(1.0)
    seen = (
        history.where(F.col("hotel_cluster").isNotNull())
        .groupBy("srch_destination_id", "hotel_market", "hotel_cluster")
        .agg(F.sum(weight).alias("weight"))
        .checkpoint(eager=True)
    )

    def likeliest(by: str) -> DataFrame:
        weights = seen.where(F.col(by).isNotNull()).groupBy(by, "hotel_cluster").agg(F.sum("weight").alias("weight"))
        return _top_clusters(weights, [by], PROPOSALS).withColumnRenamed("clusters", f"by_{by}")

    overall = seen.groupBy("hotel_cluster").agg(F.sum("weight").alias("weight")).orderBy(F.desc("weight"), "hotel_cluster")
    everywhere = [r["hotel_cluster"] for r in overall.limit(PROPOSALS).collect()] + list(range(PROPOSALS))
    none = F.array().cast("array<int>")
    places = ("srch_destination_id", "hotel_market")
    clusters = F.concat(*[F.coalesce(f"by_{place}", none) for place in places], _literal_clusters(everywhere))
    scored = _booking_features(searches.withColumn("day", event_date_text()), "event_id", *places)
    scored = scored.select("event_id", *places, chance.alias("booking_chance"))
    for place in places:
        scored = scored.join(likeliest(place), place, "left")
    return scored.select("event_id", "booking_chance", F.slice(F.array_distinct(clusters), 1, PROPOSALS).alias("clusters"))
