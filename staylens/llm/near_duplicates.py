"""Near-duplicate documents by improved consistent weighted sampling (ICWS).

A document is the set of its five-word shingles, each weighing its count times its
inverse document frequency. A consistent sample of such a set is equal for two
documents with a chance equal to their weighted Jaccard similarity. Several
samples make a band; documents that agree in a band are candidates, and candidates
are compared in full.

Comparing all pairs of a bucket would take the square of its size. Copies are made
from an original, so each document is first compared with its bucket's centre (the
document that shares most buckets with others) and with one more that all its
buckets tend to have in common. Links make classes. Buckets that still hold several
classes are then compared whole, each in one task that reads every text once.

A bucket too large for one task, such as the pages of a huge site, is divided. Its
typical text is what at least half of a few of its documents have. Each document
departs from it by some shingles, added or left out. Two documents that depart by
little are alike. Any others that are alike must depart in the same way somewhere, so
documents that share a departure make a smaller bucket. A document needs only its
rarest ones: those without which too little weight is left for any link. This goes on
until every bucket fits a task or is one class, so no link within a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.components import connected_components
from staylens.llm.expressions import stored, written
from staylens.llm.text_blocks import LETTER_OR_DIGIT, blocks, scrambled
from staylens.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Documents of similarity 0.8 share at least one of these bands with a chance of 0.998.
BANDS, BAND_SAMPLES = 12, 4
#: A bucket of up to so many documents, with so many shingles in all, is compared in one task; a larger one is divided.
#: Up to there, comparing takes less time and far less room than dividing.
TASK_DOCUMENTS, TASK_SHINGLES = 2000, 1_000_000
#: So few documents are never divided, however long they are.
SMALL_BUCKET = 8
#: Documents that a bucket's typical text is taken from. Any text gives right results; a typical one gives small buckets.
TYPICAL_DOCUMENTS = 32

#: Text whose shingles are looked up together.
PART_BYTES = 8 << 20
#: Documents added to the total, so that a few copies in a small collection aren't common.
PRIOR_DOCUMENTS = 1000
#: Steps in which an inverse document frequency grows by 1. A power of two, so that sums of weights are exact.
#: A byte has room for the steps of up to 10 ** 13 documents.
WEIGHT_STEPS = 8

_random = np.random.default_rng(20100612)
_POOL = 1 << 16
_R, _C = _random.gamma(2, 1, (2, _POOL)).astype(np.float32)
_BETA = _random.random(_POOL).astype(np.float32)
_LOG_C = np.log(_C)
_FACTORS = _random.integers(0, 2**63, BANDS * BAND_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(0, 2**63, BAND_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its different shingles as sorted hashes, and how often each occurs.

    Words are letters and digits in lower case. A text of fewer than SHINGLE_WORDS
    words is one shingle; one without words has none.
    """
    for block in blocks(texts):
        words, firsts = block.words(LETTER_OR_DIGIT)
        padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
        joined = sum(padded[k : k + len(words)] * factor for k, factor in enumerate(_WORD_FACTORS))
        for start, end in zip(firsts, firsts[1:]):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(joined[start : end - SHINGLE_WORDS + 1], return_counts=True)
            elif end > start:
                yield (words[start:end] * _WORD_FACTORS[: end - start]).sum(keepdims=True), np.ones(1, np.int64)
            else:
                yield np.empty(0, np.uint64), np.empty(0, np.int64)


def weight_steps(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """What the inverse document frequencies 1 + ln(documents / frequency) exceed 1 by, in WEIGHT_STEPS.

    With the 1, a shingle that all documents have still counts, and edits don't outweigh
    what a large group of copies has in common.
    """
    return np.round(WEIGHT_STEPS * np.log((documents + PRIOR_DOCUMENTS) / frequencies)).astype(np.uint8)


def _pieces(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values`` cut at the ``bounds``, each piece as bytes."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _joined(pieces: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(pieces.to_pylist()), kind)


def _short_keys(found: list[np.ndarray], bits: int) -> np.ndarray:
    """The first ``bits`` + 32 bits of all the hashes: a slot's number and a place in it."""
    return np.concatenate(found) >> np.uint64(32 - bits)


def shingle_weights(parts: DataFrame, documents: int, bits: int) -> DataFrame:
    """The weight of every different shingle of each ``part`` of the texts, by the number of documents that have it.

    The rows (part, slot, steps) hold one byte a shingle, in the order of the short
    keys. A part's shingles are dealt into 2 ** ``bits`` slots by their hash. A slot adds
    up what all parts ask for and answers each in the order it asked in, so four bytes
    a shingle and its count are sent there, and no text. If slots grow in number with the text, all
    but one in some thousand shingles are told apart, whatever its size.
    """

    def ask(rows: pa.Table) -> pa.Table:
        found = [found for found, _ in shingles(rows["text"].combine_chunks())]
        keys, counts = np.unique(_short_keys(found, bits), return_counts=True)
        bounds = np.append(np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(32)), len(keys))
        return pa.table(
            {
                "part": pa.repeat(rows["part"][0], 1 << bits),
                "slot": np.arange(1 << bits),
                "keys": _pieces(keys.astype(np.uint32), bounds),
                "counts": _pieces(counts.astype(np.uint32), bounds),
            }
        )

    def answer(rows: pa.Table) -> pa.Table:
        different, at = np.unique(_joined(rows["keys"], np.uint32), return_inverse=True)
        frequencies = np.bincount(at, _joined(rows["counts"], np.uint32), len(different))
        bounds = np.cumsum([0, *(len(piece) // 4 for piece in rows["keys"].to_pylist())])
        return pa.table({"part": rows["part"], "slot": rows["slot"], "steps": _pieces(weight_steps(frequencies, documents)[at], bounds)})

    asked = parts.groupBy("part").applyInArrow(ask, "part long, slot long, keys binary, counts binary")
    return asked.groupBy("slot").applyInArrow(answer, "part long, slot long, steps binary")


def _levels(logs: np.ndarray, r: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return np.floor(logs / r + beta)


@lru_cache(maxsize=64)
def _ranks(log: np.float32) -> np.ndarray:
    """For each entry of the pool of random triples, the rank of a shingle with this logarithm of its weight."""
    return _LOG_C - _R * (_levels(log, _R, _BETA) - _BETA + 1)


def band_keys(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The document's samples in each band, as one number a band; no bands without shingles."""
    if not len(found):
        return np.empty(0, np.uint64)
    samples, logs = np.empty(len(_FACTORS), np.uint64), np.log(weights).astype(np.float32)
    values, counts = np.unique(logs, return_counts=True)
    usual = values[counts.argmax()]  # most shingles have one weight, so their ranks are looked up
    order, split = np.argsort(logs != usual, kind="stable"), counts.max()
    found, logs = found[order], logs[order]
    for first in range(0, len(_FACTORS), step := max(1, min(len(_FACTORS), (1 << 13) // len(found)))):
        drawn = ((found * _FACTORS[first : first + step, None]) >> np.uint64(48)).view(np.int64)
        others = drawn[:, split:]
        r, beta = _R.take(others), _BETA.take(others)
        ranks = [_ranks(usual).take(drawn[:, :split]), _LOG_C.take(others) - r * (_levels(logs[split:], r, beta) - beta + 1)]
        at = np.concatenate(ranks, 1).argmin(1)
        entry = drawn[np.arange(len(at)), at]
        level = _levels(logs[at], _R[entry], _BETA[entry]).astype(np.int64).view("uint64")
        samples[first : first + step] = scrambled(found[at] + level * np.uint64(0x9E3779B97F4A7C15))
    return scrambled((samples.reshape(BANDS, -1) * _PLACES).sum(1))


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two sets of (sorted hashes, weights); 0 if either is empty."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][in_a], b[1][in_b]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared)) if shared else 0.0


def links_between_classes(
    documents: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, min_similarity: float
) -> list[tuple[int, int]]:
    """Pairs of documents (sorted hashes, weights) that are alike and join their classes; no more than it takes."""
    order = np.argsort(classes, kind="stable")
    classes = classes[order]
    keys = np.concatenate([documents[i][0] for i in order])
    weights = np.concatenate([documents[i][1] for i in order])
    starts = np.cumsum([0, *(len(documents[i][0]) for i in order)])
    totals = np.add.reduceat(weights, starts[:-1])
    _, places = np.unique(keys, return_inverse=True)
    own, joined, links = np.zeros(places.max() + 1), classes.copy(), []
    for i, following in enumerate(np.searchsorted(classes, classes, "right")):
        if (joined[following:] == joined[i]).all():
            continue
        mine, others = slice(starts[i], starts[i + 1]), slice(starts[following], None)
        own[places[mine]] = weights[mine]
        shared = np.add.reduceat(np.minimum(own[places[others]], weights[others]), starts[following:-1] - starts[following])
        own[places[mine]] = 0
        for j in following + np.flatnonzero(shared / (totals[i] + totals[following:] - shared) >= min_similarity):
            if joined[j] != joined[i]:
                links.append((int(order[i]), int(order[j])))
                joined[joined == joined[j]] = joined[i]
    return links


def typical(documents: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles whose median weight in the documents isn't 0, as sorted hashes, and those medians."""
    keys, weights = (np.concatenate(part) for part in zip(*documents))
    order = np.lexsort((weights, keys))
    found, first, count = np.unique(keys[order], return_index=True, return_counts=True)
    middle = count - (len(documents) + 1) // 2
    return found[middle >= 0], weights[order][(first + middle)[middle >= 0]]


def departures(own: tuple[np.ndarray, np.ndarray], usual: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How a document departs from a typical text: a hash for each shingle with more or less weight, and the difference."""
    keys = np.union1d(own[0], usual[0])
    more = np.zeros(len(keys))
    more[np.searchsorted(keys, own[0])] = own[1]
    more[np.searchsorted(keys, usual[0])] -= usual[1]
    differs = more != 0
    return np.where(more > 0, keys, ~keys)[differs], np.abs(more[differs])


def _buckets(members: DataFrame) -> DataFrame:
    """The rows (doc_id, shingles, band, key) that share a band's key with others, with their number as ``size``."""
    # Counts and heads are stored: Spark divides a hot key of a join only if neither side is still being grouped.
    shared = stored(members.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1"))
    return stored(members.join(shared, ["band", "key"]))


def _central_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each document with two heads of its buckets."""
    ranks = members.groupBy("doc_id").agg(F.sum("size").alias("shares"))
    ranked = members.join(ranks, "doc_id")
    heads = stored(
        ranked.groupBy("band", "key").agg(
            F.max(F.struct("shares", "doc_id")).alias("centre"),
            F.max(F.struct(F.xxhash64("doc_id"), "doc_id")).alias("other"),
        )
    )
    pairs = members.join(heads, ["band", "key"]).select(
        "doc_id", F.explode(F.array("centre.doc_id", "other.doc_id")).alias("head")
    )
    pair = F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b")
    return pairs.where("doc_id != head").select(*pair).distinct()


def _open_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows (bucket, doc_id, shingles) of buckets with several classes, with class and whether the bucket is ``large``.

    Of buckets with the same documents one stays.
    """
    placed = stored(
        members.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "bucket", "doc_id", "shingles", F.coalesce("component", "doc_id").alias("class")
        )
    )
    several = (
        placed.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.sum("shingles").alias("total"),
            F.min("class").alias("first"),
            F.max("class").alias("last"),
            F.bit_xor(F.xxhash64("doc_id")).alias("documents"),
        )
        .where("first != last")
        .groupBy("size", "first", "last", "documents")
        .agg(F.min(F.struct("bucket", "total")).alias("one"))
    )
    too_large = (F.col("size") > TASK_DOCUMENTS) | (F.col("one.total") > TASK_SHINGLES)
    large = (F.col("size") > SMALL_BUCKET) & too_large
    return stored(placed.join(stored(several.select("one.bucket", large.alias("large"))), "bucket"))


def _divided(departed: DataFrame, classes: DataFrame) -> DataFrame:
    """Smaller buckets (bucket, doc_id, shingles) of documents that depart from their bucket's typical text in the same way.

    Departures that only one class has are of no use. The others are taken from the
    rarest on, while what is left with them still has the weight that a link needs.
    """
    rows = (
        departed.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "bucket", "doc_id", "shingles", "needed", F.coalesce("component", "doc_id").alias("class"),
            F.explode(F.arrays_zip("ways", "amounts")).alias("departure"),
        )
        .withColumn("way", F.xxhash64("bucket", "departure.ways"))
    )
    useful = stored(
        rows.groupBy("way")
        .agg(F.count("*").alias("documents"), F.min("class").alias("first"), F.max("class").alias("last"))
        .where("first != last")
        .select("way", "documents")
    )
    from_common = Window.partitionBy("bucket", "doc_id").orderBy(F.desc("documents"), "way").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(useful, "way")
        .withColumn("left", F.sum("departure.amounts").over(from_common))
        .where(F.col("left") >= F.col("needed") - 1e-6 * F.col("shingles"))
        .select(F.col("way").alias("bucket"), "doc_id", "shingles")
        .distinct()
    )


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest doc_id of the document's class, for every row.

    Documents are in one class if they have the same text, or if a chain of pairs
    at least ``min_similarity`` alike joins them. Texts without words are alike only
    if equal; a missing text is like no other. Rows with the same doc_id are one
    document. A row without a doc_id gets the class of its text's copies, or NULL.
    Very long texts are compared whole.
    """
    copy = F.md5(F.coalesce("text", F.concat(F.lit("no text, document "), "doc_id"), F.lit("nothing")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("copy", F.unhex(copy))
    documents, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    bits = (size // PART_BYTES).bit_length()
    parts = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(1 << bits)))

    def sketch(texts: pa.Table, weights: pa.Table) -> pa.Table:
        found, counts = zip(*shingles(texts["text"].combine_chunks()))
        _, at = np.unique(_short_keys(found, bits), return_inverse=True)
        steps = _joined(weights.sort_by("slot")["steps"], np.uint8)[at]
        bounds = np.cumsum([0, *map(len, found)])
        own = (1 + steps / WEIGHT_STEPS) * np.concatenate(counts)
        own = [own[start:end] for start, end in zip(bounds, bounds[1:])]
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "copy": texts["copy"],
                "bands": pa.array([band_keys(*each).view("int64") for each in zip(found, own)], pa.list_(pa.int64())),
                "steps": _pieces(steps, bounds),
            }
        )

    def weighted(batch: pa.RecordBatch, side: str = "") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for (found, counts), steps in zip(shingles(batch["text" + side]), batch["steps" + side]):
            yield found, (1 + np.frombuffer(steps.as_buffer(), np.uint8) / WEIGHT_STEPS) * counts

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [weighted_jaccard(a, b) >= min_similarity for a, b in zip(weighted(batch, "_a"), weighted(batch, "_b"))]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(alike, pa.bool_())], ["a", "b", "alike"])

    def compare_bucket(rows: pa.Table) -> pa.Table:
        documents = list(weighted(rows.combine_chunks().to_batches()[0]))
        found = links_between_classes(documents, rows["class"].to_numpy(), min_similarity)
        ids = rows["doc_id"].to_numpy()[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": ids[:, 0], "b": ids[:, 1]})

    def typical_text(rows: pa.Table) -> pa.Table:
        usual, weights = typical(list(weighted(rows.combine_chunks().to_batches()[0])))
        return pa.table({"bucket": rows["bucket"][:1], "usual": [usual.view("int64")], "weights": [weights]})

    def depart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, allowed = [], []
            for at, own in enumerate(weighted(batch)):
                usual = batch["usual"][at].values.to_numpy().view("uint64"), batch["weights"][at].values.to_numpy()
                found.append(departures(own, usual))
                allowed.append((1 - min_similarity) / (1 + min_similarity) * own[1].sum())
            excess = pa.array([amounts.sum() - most for (_, amounts), most in zip(found, allowed)], pa.float64())
            ways = pa.array([ways.view("int64") for ways, _ in found], pa.list_(pa.int64()))
            amounts = pa.array([amounts for _, amounts in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch["bucket"], batch["doc_id"], batch["shingles"], excess, ways, amounts],
                ["bucket", "doc_id", "shingles", "excess", "ways", "amounts"],
            )

    def departed_from_typical(large: DataFrame, texts: DataFrame) -> DataFrame:
        """The documents of large buckets with their departures, what a link needs of them, and the bucket's most typical document.

        Two documents are alike if the weights they differ by are small against their total
        weights. ``excess`` is what a document departs by beyond its part of that. If two
        excesses add up to nothing or less, the documents are alike. If not, they are only alike
        if half the sum is a departure of both.
        """
        part = F.pmod(F.xxhash64("doc_id"), F.lit(TYPICAL_DOCUMENTS)).alias("part")
        some = stored(large.groupBy("bucket", part).agg(F.min("doc_id").alias("doc_id")))
        usual = stored(
            some.join(texts, "doc_id").select("bucket", "text", "steps").groupBy("bucket")
            .applyInArrow(typical_text, "bucket long, usual array<long>, weights array<double>")
        )
        departed = stored(
            large.join(texts, "doc_id").join(usual, "bucket").select("bucket", "doc_id", "shingles", "text", "steps", "usual", "weights")
            .mapInArrow(depart, "bucket long, doc_id long, shingles long, excess double, ways array<long>, amounts array<double>")
        )
        nearest = stored(departed.groupBy("bucket").agg(F.min(F.struct("excess", "doc_id")).alias("nearest")))
        return departed.join(nearest, "bucket").withColumn("needed", (F.col("excess") + F.col("nearest.excess")) / 2)

    def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        for side in "ab":
            own = texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"), F.col("steps").alias(f"steps_{side}"))
            pairs = pairs.join(own, side)
        return pairs

    def links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        return stored(with_texts(pairs, texts).mapInArrow(compare, "a long, b long, alike boolean").where("alike").select("a", "b"))

    weights = shingle_weights(parts, documents, bits)
    sketched = written(
        parts.groupBy("part").cogroup(weights.groupBy("part"))
        .applyInArrow(sketch, "doc_id long, copy binary, bands array<long>, steps binary")
    )
    first = [F.min_by(c, "doc_id").alias(c) for c in ("bands", "steps")]
    originals = written(sketched.groupBy("copy").agg(F.min("doc_id").alias("doc_id"), *first))
    length = F.octet_length("steps").cast("long").alias("shingles")
    sampled = originals.where("doc_id IS NOT NULL").select("doc_id", length, F.posexplode("bands").alias("band", "key"))
    members = _buckets(sampled)
    # Only texts that may be like others are picked, with their weights.
    candidates = originals.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "copy", "steps")
    known = written(texts.join(candidates, ["doc_id", "copy"]).select("doc_id", "text", "steps"))
    alike = links(_central_pairs(members), known)
    classes = connected_components(alike)
    buckets = members.select(F.xxhash64("band", "key").alias("bucket"), "doc_id", "shingles")
    several = _open_buckets(buckets, classes)
    # Few documents are left, so their texts are picked once and not looked for among all texts in each round.
    open_texts = written(known.join(several.select("doc_id").distinct(), "doc_id", "left_semi"))
    while True:
        large, whole = several.where("large"), several.where("NOT large").select("bucket", "doc_id", "class")
        compared = whole.join(open_texts, "doc_id").groupBy("bucket").applyInArrow(compare_bucket, "a long, b long")
        alike = written(alike.union(compared))
        if large.isEmpty():
            break
        departed = departed_from_typical(large, open_texts)
        near = departed.where("needed <= 0").select(F.col("doc_id").alias("a"), F.col("nearest.doc_id").alias("b"))
        alike = written(alike.union(near.where("a != b").distinct()))
        classes = connected_components(alike)
        several = _open_buckets(written(_divided(departed, classes)), classes)
    classes = connected_components(alike)
    renamed = sketched.join(originals.select("copy", F.col("doc_id").alias("original")), "copy")
    return renamed.join(classes.withColumnRenamed("node", "original"), "original", "left").select(
        "doc_id", F.coalesce("component", "original").alias("class_id")
    )


def keep_one_of_each_class(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One document of each class of near duplicates, with its columns unchanged.

    The document with the smallest doc_id stays. Of rows that share a doc_id one
    stays. Rows without a doc_id can't be told apart and stay.
    """
    classes = near_duplicate_classes(docs, min_similarity).where("doc_id = class_id").select("doc_id").distinct()
    named = docs.join(classes, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
