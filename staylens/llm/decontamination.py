"""Benchmark passages in training documents, by a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words. A document holds a
window only if it holds the window's rarest word, so only that word is joined
(for exact containment one word is a long enough prefix). Its place in the window
says where the window would begin in the document; windows that would overrun the
document are dropped, and the rest are compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.expressions import NON_WORD_RUN, ascii_lower, stored
from staylens.sources.tables import read_table

WINDOW = 10
#: Slots of the word filter sent to every task, one byte each: SLOTS_PER_WORD for each word, within these limits.
FEWEST_SLOTS, MOST_SLOTS = 1 << 18, 1 << 22
SLOTS_PER_WORD = 16
#: Phrases of up to so many bytes are sent to every task; for more, text positions are shuffled to them.
BROADCAST_BYTES = 32 << 20


def _words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters; the first and last may be empty."""
    return F.split(F.coalesce(text, F.lit("")), NON_WORD_RUN)


def _n_words(words: Column) -> Column:
    """The number of words in what ``_words`` gives."""
    empty = lambda at: F.when(F.element_at(words, at) == "", 1).otherwise(0)
    return F.when(F.size(words) == 1, 1 - empty(1)).otherwise(F.size(words) - empty(1) - empty(-1))


def _slot(word: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(slots)).cast("int")


def _filter_for(keys: DataFrame) -> Column:
    """A condition on ``key`` that every key of ``keys`` meets, and few others.

    The driver gathers slot numbers, so never more than MOST_SLOTS of them.
    """
    taken = [slot for (slot,) in keys.select(_slot(F.col("key"), MOST_SLOTS)).distinct().collect()]
    size = min(max(1 << (SLOTS_PER_WORD * len(taken)).bit_length(), FEWEST_SLOTS), MOST_SLOTS)
    slots = bytearray(size)
    for slot in taken:
        slots[slot % size] = 1
    return F.substring(F.lit(bytes(slots)), _slot(F.col("key"), size) + 1, F.lit(1)) == F.lit(b"\x01")


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every window of every item: ``item_id``, ``phrase`` (words joined by spaces) and ``size``.

    An item shorter than a window, but not empty, is one window. NULL and empty
    items give none. Repeated items and windows are listed once.
    """
    words = F.array_remove(_words(ascii_lower(F.col("text"))), "")
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("words"))
        .select("item_id", F.array_join("words", " ").alias("phrase"), F.size("words").alias("size"))
        .distinct()
    )


def _with_rarest_word(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Each phrase with the word of it that is rarest in all texts, and that word's place.

    Words are counted, and later joined, by their lower-case form (``key``): equal
    words have equal keys, and the phrase itself is compared afterwards.
    """
    placed = phrases.select("phrase", "size", F.posexplode(F.split("phrase", " ")).alias("place", "word"))
    placed = placed.withColumn("key", F.lower("word")).drop("word")
    counts = (
        texts.select(F.explode(_words(F.col("text"))).alias("word"))
        .select(F.lower("word").alias("key"))
        .where(_filter_for(placed))
        .groupBy("key")
        .count()
    )
    rarest_first = Window.partitionBy("phrase").orderBy(F.coalesce("count", F.lit(0)), "place")
    ranked = placed.join(counts, "key", "left").withColumn("rank", F.row_number().over(rarest_first))
    return ranked.where("rank = 1").select("key", "place", "phrase", "size")


def find_phrases(texts: DataFrame, phrases: DataFrame, window: int = WINDOW, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Every occurrence of every phrase: ``doc_id``, ``start``, ``end`` (in words) and ``phrase``.

    Phrases that fit into ``broadcast_bytes`` go to the texts, so a frequent word gathers
    nothing anywhere. More phrases than that are stored and joined by a shuffle, in which
    Spark divides a frequent word's positions.
    """
    wanted = stored(_with_rarest_word(phrases, texts))
    size = wanted.agg(F.sum(F.octet_length("phrase") + F.octet_length("key") + 16)).first()[0] or 0
    sent = F.broadcast(wanted) if size <= broadcast_bytes else wanted
    reach = F.greatest(F.col("at") - (window - 1), F.lit(0))
    places = (
        texts.select("doc_id", _words(F.col("text")).alias("words"))
        .select("doc_id", "words", F.posexplode("words").alias("at", "word"))
        .withColumn("key", F.lower("word"))
        .where(_filter_for(wanted))
        .select(
            "doc_id",
            "key",
            "at",
            reach.alias("from"),
            F.slice("words", reach + 1, F.lit(2 * window - 1)).alias("around"),
        )
    )
    first = F.col("at") - F.col("place")
    held = F.slice("around", F.greatest(first - F.col("from"), F.lit(0)) + 1, F.col("size"))
    return (
        places.join(sent, "key")
        .where((first >= F.col("from")) & (first - F.col("from") + F.col("size") <= F.size("around")))
        .where(ascii_lower(F.array_join(held, " ")) == F.col("phrase"))
        .select("doc_id", first.alias("start"), (first + F.col("size")).alias("end"), "phrase")
    )


def _covered(spans: Column) -> Column:
    """How many positions the sorted, possibly overlapping spans cover."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reach"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(span.end - F.greatest(span.start, state.reach), F.lit(0))
        reach = F.greatest(state.reach, span.end)
        return F.struct((state.covered + fresh).alias("covered"), reach.alias("reach"))

    return F.aggregate(spans, start, add, lambda state: state.covered)


def benchmark_hits(texts: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents that hold a benchmark window: ``doc_id``, ``n_hit`` words and sorted ``items``.

    ``texts`` has doc_id and text. Rows with the same doc_id count as one
    document. Documents without a hit, or with NULL text, are not listed. Items
    without an id make hits but are not named.
    """
    windows = stored(item_windows(benchmark, window))
    found = stored(find_phrases(texts, windows.select("phrase", "size").distinct(), window))
    hits = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    items = (
        found.select("doc_id", "phrase")
        .distinct()
        .join(windows.select("phrase", "item_id"), "phrase")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    return hits.join(items, "doc_id").select("doc_id", _covered(F.col("spans")).cast("long").alias("n_hit"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any benchmark item, with their columns unchanged.

    NULL and empty texts hold none and stay. Rows without a doc_id can't be
    matched and stay. An empty benchmark keeps everything.
    """
    hits = benchmark_hits(docs.select("doc_id", "text"), benchmark, window)
    return docs.join(hits.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words that lie in benchmark passages, and whose."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", _n_words(_words(F.col("text"))).cast("long").alias("n_words"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
        )
    )
