"""Texts scored by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts, counted over all training texts by Spark. A
byte is predicted from the longest context known; if it never followed that
context, the model pays for an escape and tries the context one byte shorter,
leaving out the bytes that the longer one has already ruled out (symbol exclusion).

All of this depends only on the byte and the ORDER bytes before it, its gram. So a
text's score is a sum over its grams. The common grams are looked up in each task.
The others are joined to their scores, which are worked out where the counts of
their contexts lie. The trie keeps every context, so it grows with the training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.expressions import stored
from staylens.llm.text_blocks import EDGE, NOT_BLANK, Block, blocks, scrambled
from staylens.sources.tables import read_table

#: Bytes of context that the model looks back at most.
ORDER = 5
#: Grams that make up at least one in so many are looked up in each task; the rest are joined.
COMMON_GRAMS = 1 << 23
#: Words that make up at least one in so many are looked up in each task; the rest are joined.
COMMON_WORDS = 1 << 20
#: Documents whose remainder this is are held out of training.
FOLDS, HELD_OUT = 7, 2

#: Counts that one task gathers before it passes them on.
_MOST_COUNTS = 4_000_000
#: Bytes of a context that place it in a partition; counts of grams no longer than this are shared with all.
_PLACE = 3
_END_OF_TEXT = scrambled(np.array([EDGE], np.uint64))


def fold(doc_id: Column) -> Column:
    """The document's fold, set by the checksum of its id."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % FOLDS


def _grams(block: Block) -> np.ndarray:
    """For each byte of each text and its end, that byte and the ORDER bytes before it, as one number."""
    data = block.data.astype(np.uint64)
    grams = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        grams |= data[ORDER - back : -back] << np.uint64(8 * back)
    scored = np.zeros(len(data) + 1, np.int8)
    scored[block.starts] += 1
    scored[block.ends + 1] -= 1
    return grams[np.cumsum(scored)[ORDER:-1] > 0]


class _Counter:
    """Counts of 64-bit keys, merged now and then so that memory follows the different keys."""

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray) -> None:
        found, counts = np.unique(keys, return_counts=True)
        self.keys.append(found)
        self.counts.append(counts)
        self.size += len(found)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.__init__()
        return keys[firsts], np.add.reduceat(counts, firsts)


def _counts(texts: DataFrame) -> DataFrame:
    """How often each gram and each word occurs in all texts: ``kind``, ``key`` and ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = {"gram": _Counter(), "word": _Counter()}

        def rows(most: int) -> Iterator[pa.RecordBatch]:
            for kind, counter in counters.items():
                if counter.size > most:
                    keys, counts = counter.merged()
                    kinds = pa.array([kind]).take(pa.array(np.zeros(len(keys), "int32")))
                    yield pa.RecordBatch.from_arrays(
                        [kinds, pa.array(keys.view("int64")), pa.array(counts)], ["kind", "key", "count"]
                    )

        for batch in batches:
            for block in blocks(batch["text"], edges=ORDER):
                counters["gram"].add(_grams(block))
                counters["word"].add(np.append(block.words(NOT_BLANK)[0], np.repeat(_END_OF_TEXT, len(block.starts))))
                yield from rows(_MOST_COUNTS)
        yield from rows(0)

    rows = texts.select("text").mapInArrow(count, "kind string, key long, count long")
    return rows.groupBy("kind", "key").agg(F.sum("count").alias("count"))


class CommonGrams:
    """Scores of the common grams, each in a slot set by its hash; grams that lost their slot are searched for."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        self.bits = max(len(grams) * 2, 1).bit_length()
        self.grams = np.full(1 << self.bits, -1, np.int64)
        self.scores = np.zeros(1 << self.bits, np.float32)
        slots = self._slots(grams)
        self.grams[slots] = grams
        lost = self.grams[slots] != grams
        self.scores[slots[~lost]] = scores[~lost]
        order = np.argsort(grams[lost])
        self.lost, self.lost_scores = grams[lost][order], scores[lost][order]

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each gram, 0 for those that aren't common, and the places of the latter."""
        slots = self._slots(grams)
        found = self.grams[slots] == grams
        scores = np.where(found, self.scores[slots], np.float32(0))
        missing = np.flatnonzero(~found)
        if len(self.lost):
            at = np.minimum(np.searchsorted(self.lost, grams[missing]), len(self.lost) - 1)
            found = self.lost[at] == grams[missing]
            scores[missing[found]] = self.lost_scores[at[found]]
            missing = missing[~found]
        return scores, missing


def _cut(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each gram."""
    return grams & ((1 << 8 * size) - 1)


def _shortened(grams: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different endings of ``size`` bytes, sorted, and their counts."""
    found, at = np.unique(_cut(grams, size), return_inverse=True)
    return found, np.bincount(at, counts, len(found))


def gram_scores(grams: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """log10 of the probability of each gram's last byte after the others.

    ``levels[k]`` has the sorted training grams of k + 1 bytes and their counts. An
    escape has the chance d / (n + d) after n bytes of d kinds (PPM method C). Some
    byte is always left to escape to, as text in lower case has no A-Z.
    """
    scores = np.zeros(len(grams))
    rest = np.arange(len(grams))  # grams whose last byte hasn't been predicted yet
    ruled_out, kinds_out = np.zeros((2, len(grams)))
    for order in reversed(range(ORDER + 1)):
        known, counts = levels[order]
        if not len(known):
            continue
        contexts, firsts = np.unique(known >> 8, return_index=True)
        n, kinds = np.add.reduceat(counts, firsts), np.diff(np.append(firsts, len(known)))
        wanted = _cut(grams[rest], order + 1)
        context = np.minimum(np.searchsorted(contexts, wanted >> 8), len(contexts) - 1)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        reached, seen = contexts[context] == wanted >> 8, known[at] == wanted
        left, kinds_left = n[context] - ruled_out, kinds[context] - kinds_out
        possible = reached & (left > 0)
        chance = np.where(seen, counts[at], kinds_left) / np.where(possible, left + kinds_left, 1)
        scores[rest] += np.log10(np.where(possible, chance, 1))
        if order:
            # What the bytes known after this context count after the next shorter one.
            shorter, shorter_counts = levels[order - 1]
            counts_out = np.add.reduceat(shorter_counts[np.searchsorted(shorter, _cut(known, order))], firsts)
            ruled_out, kinds_out = (np.where(reached, x[context], 0)[~seen] for x in (counts_out, kinds))
        else:
            kinds_out = kinds[context][~seen]
        rest = rest[~seen]
    scores[rest] -= np.log10(256 - kinds_out)
    return scores


def _common_grams(counts: DataFrame) -> CommonGrams:
    """The common grams of training. Each was seen in full, so its score needs no escape."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    context = Window.partitionBy(F.shiftright("key", 8))
    chance = F.col("count") / (F.sum("count").over(context) + F.count("*").over(context))
    scored = counts.select("key", "count", F.log10(chance).alias("score"))
    common = scored.where(F.col("count") * COMMON_GRAMS >= total).select("key", "score").toArrow()
    return CommonGrams(common["key"].to_numpy(), common["score"].to_numpy())


def _whole_endings(batches: Iterator[pa.RecordBatch], most: int = _MOST_COUNTS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts in parts of about ``most`` rows that never divide the grams of one context ending.

    The rows come sorted by that ending.
    """
    parts, size = [], 0
    for batch in batches:
        keys, counts = batch["key"].to_numpy(), batch["count"].to_numpy()
        if size >= most:
            endings = _cut(np.append(parts[-1][0][-1], keys) >> 8, _PLACE)
            changes = np.flatnonzero(endings[1:] != endings[:-1])
            if len(changes):
                parts.append((keys[: changes[0]], counts[: changes[0]]))
                yield tuple(map(np.concatenate, zip(*parts)))
                keys, counts = keys[changes[0] :], counts[changes[0] :]
                parts, size = [], 0
        if len(keys):
            parts.append((keys, counts))
            size += len(keys)
    if parts:
        yield tuple(map(np.concatenate, zip(*parts)))


def _scores_of(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """``key`` and ``log``, the score, of different ``grams`` (key), from the ``counts`` of all training grams.

    Counts and grams are dealt and sorted by the end of their context, so that a gram meets
    all its longer contexts. A task holds some whole groups of one ending at a time; a group
    has at most 256 ** (ORDER + 1 - _PLACE) different grams, however large the training texts.
    """
    short = counts.groupBy(F.expr(f"key & {(1 << 8 * _PLACE) - 1}").alias("key")).agg(F.sum("count").alias("count")).toArrow()
    short = short["key"].to_numpy(), short["count"].to_numpy()
    shared = grams.sparkSession.sparkContext.broadcast([_shortened(*short, size) for size in range(1, _PLACE + 1)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _whole_endings(batches):
            wanted, trained = keys[counts == 0], counts > 0
            longer = [_shortened(keys[trained], counts[trained], size) for size in range(_PLACE + 1, ORDER + 2)]
            scores = gram_scores(wanted, shared.value + longer)
            yield pa.RecordBatch.from_arrays([pa.array(wanted), pa.array(scores)], ["key", "log"])

    place = F.expr(f"shiftright(key, 8) & {(1 << 8 * _PLACE) - 1}")
    rows = counts.select("key", "count").union(grams.select("key", F.lit(0).cast("long")))
    return rows.repartition(place).sortWithinPartitions(place).mapInArrow(score, "key long, log double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of the texts in ``training``.

    ``score`` is log10 of the probability that the byte model gives the text in
    lower case. ``base_score`` does the same by words alone, each as likely as
    its count in training plus one; ``n_tokens`` counts the words and the end of
    the text, and ``n_known`` those that training has. NULL text counts as empty.
    Each row is scored on its own, whether or not others share its doc_id.
    Without training texts, every byte is equally likely and no word is known.
    """
    context = docs.sparkSession.sparkContext
    counts = stored(_counts(training))
    grams = counts.where("kind = 'gram'").select("key", "count")
    words = counts.where("kind = 'word'").select("key", "count")
    tokens, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("count") * COMMON_WORDS >= tokens).toArrow().sort_by("key")
    shared = context.broadcast(
        (_common_grams(grams), common["key"].to_numpy(), np.log10(common["count"].to_numpy() + 1.0))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_grams, known, logs = shared.value
        end = np.searchsorted(known, _END_OF_TEXT.view("int64"))[0]
        end_log = logs[end] if len(known) else 0.0

        def sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values, dtype=np.float64))[firsts])

        def rare(keys: np.ndarray, places: np.ndarray, firsts: np.ndarray) -> pa.Array:
            """For each text, its keys at the places."""
            return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, firsts).astype("int32")), pa.array(keys[places]))

        for batch in batches:
            for block in blocks(batch["text"], edges=ORDER):
                found, firsts = block.words(NOT_BLANK)
                found = found.view("int64")
                at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
                is_common = known[at] == found if len(known) else np.zeros(len(found), bool)
                found_grams = _grams(block).view("int64")
                gram_firsts = np.append(0, np.cumsum(block.ends - block.starts + 1))
                scores, rare_grams = common_grams.look_up(found_grams)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(block.first, block.last - block.first),
                        pa.array(np.diff(firsts) + 1),
                        pa.array(sums(is_common, firsts).astype("int64") + bool(len(known))),
                        pa.array(sums(np.where(is_common, logs[at] if len(known) else 0, 0), firsts) + end_log),
                        pa.array(sums(scores, gram_firsts)),
                        rare(found, np.flatnonzero(~is_common), firsts),
                        rare(found_grams, rare_grams, gram_firsts),
                    ],
                    ["doc_id", "n_tokens", "n_common", "common_log", "common_score", "words", "grams"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = texts.mapInArrow(
        score,
        "doc_id long, n_tokens long, n_common long, common_log double, common_score double, "
        "words array<long>, grams array<long>",
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_words = (
        scored.select("row", F.explode("words").alias("key"))
        .join(words.where(F.col("count") * COMMON_WORDS < tokens), "key")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_log"))
    )
    grams_of_rows = scored.select("row", F.explode("grams").alias("key"))
    rare_grams = (
        grams_of_rows.join(stored(_scores_of(grams_of_rows.select("key").distinct(), grams)), "key")
        .groupBy("row")
        .agg(F.sum("log").alias("rare_score"))
    )
    return scored.drop("words", "grams").join(rare_words, "row", "left").join(rare_grams, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (
            F.col("common_log")
            + F.coalesce("rare_log", F.lit(0.0))
            - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))
        ).alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model of the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id")) == HELD_OUT
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
