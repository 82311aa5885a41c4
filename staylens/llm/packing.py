"""Documents packed into training sequences of a fixed number of tokens.

Only the lengths matter for packing, and there are no more of them than tokens in
a sequence. So the driver plans with one count per length: it finds the fullest
combination of the lengths left (minimum bin slack), uses it as often as they
last, and goes on. The cluster then numbers the pieces of each length and looks up
where each number goes.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.expressions import brought_back, set_aside, stored
from staylens.sources.tables import read_table

SEQUENCE_TOKENS = 1024
#: Put after each document.
END_ID = 2
#: A word this long goes to the slower tokenizer, whose time grows less with a word's length.
LONG_WORD = 2000

#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@cache
def _encoder(folder: str):
    """A function from text to token ids, by the vocabulary in byte_bpe_50k.json.

    The same vocabulary in byte_bpe_50k.tiktoken gives the same ids several times
    faster, but takes very long on very long words and runs of white space.
    """
    import tiktoken
    from tokenizers import Tokenizer

    thorough = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = tuple(token.content for token in thorough.get_added_tokens_decoder().values())
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    quick = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        words = text.split()
        blanks = len(text) - sum(map(len, words))
        if max(map(len, words), default=0) > LONG_WORD or blanks > len(words) + LONG_WORD or any(s in text for s in special):
            return thorough.encode(text, add_special_tokens=False).ids
        return quick.encode_ordinary(text)

    return encode


def tokenized_pieces(docs: DataFrame, folder: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: its place among the document's ids, and their checksum.

    A document longer than ``capacity`` is cut so that all pieces but the first
    are full. NULL text counts as empty and is one piece with the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(folder)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length make the fullest sequence that holds the longest piece.

    Subset sums are bits of one integer: bit t is set when some choice of pieces
    has t tokens. Longer pieces come first, so they are also used first.
    """
    longest, *others = sorted(counts, reverse=True)
    room = capacity - longest
    within = (1 << (room + 1)) - 1
    sums = [1]
    lengths = [n for n in ([longest] if counts[longest] > 1 else []) + others if n <= room]
    for length in lengths:
        reached, left, many = sums[-1], min(counts[length] - (length == longest), room // length), 1
        while left:
            many = min(many, left)
            reached |= reached << (many * length) & within
            left -= many
            many *= 2
        sums.append(reached)
        if reached >> room:
            break
    best, chosen = sums[-1].bit_length() - 1, {longest: 1}
    for length, before in reversed(list(zip(lengths, sums))):
        while not before >> best & 1:
            best -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


@dataclass
class PackingPlan:
    """Where the n-th piece of each length goes, as runs of consecutive numbers.

    A run gives ``repeats`` sequences one piece each, then does so again for the
    next piece of that length in the same sequences.
    """

    lengths: list[int] = field(default_factory=list)
    firsts: list[int] = field(default_factory=list)
    repeats: list[int] = field(default_factory=list)
    sequences: list[int] = field(default_factory=list)
    offsets: list[int] = field(default_factory=list)
    total: int = 0


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> PackingPlan:
    """Pack ``counts[length]`` pieces of each length into few sequences of ``capacity`` tokens."""
    left, plan = dict(counts), PackingPlan()
    while left:
        chosen = fullest_combination(left, capacity)
        repeats = min(left[length] // times for length, times in chosen.items())
        offset = 0
        for length, times in chosen.items():
            plan.lengths.append(length)
            plan.firsts.append(counts[length] - left[length])
            plan.repeats.append(repeats)
            plan.sequences.append(plan.total)
            plan.offsets.append(offset)
            offset += length * times
            left[length] -= repeats * times
            if not left[length]:
                del left[length]
        plan.total += repeats
    return plan


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, by many tasks also when most have one length."""
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("length", "part").count()
    firsts = firsts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    return (
        pieces.withColumn("number", F.row_number().over(own) - 1)
        .join(firsts, ["length", "part"])
        .withColumn("number", F.col("number") + F.col("first"))
        .drop("part", "first")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Every sequence is filled from offset 0 without gaps. Repeated rows are packed
    each on their own. An empty table gives an empty result. Columns named ``sequence_id``
    or ``offset`` are replaced.
    """
    given = pieces.columns
    pieces = stored(set_aside(pieces, ["doc_id", "piece", "length", "ids_crc32"]))
    plan = plan_packing({row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}, capacity)
    order = np.lexsort((plan.firsts, plan.lengths))
    columns = [np.array(c, "int64")[order] for c in (plan.lengths, plan.firsts, plan.repeats, plan.sequences, plan.offsets)]
    shared = pieces.sparkSession.sparkContext.broadcast(columns)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, firsts, repeats, sequences, offsets = shared.value
        size, number = length.to_numpy(), number.to_numpy()
        run = np.searchsorted((lengths << 48) + firsts, (size << 48) + number, side="right") - 1
        copy, sequence = np.divmod(number - firsts[run], repeats[run])
        return pd.DataFrame({"sequence_id": sequences[run] + sequence, "offset": offsets[run] + copy * size})

    placed = _numbered(pieces).withColumn("at", place("length", "number")).select(*pieces.columns, "at.*")
    return brought_back(placed, given, ["doc_id", "piece", "length", "ids_crc32"], ["sequence_id", "offset"])


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces placed in sequences of 1,024 tokens.

    ``tokenizers`` is the folder of vocabulary files; TOKENIZER_DIR by default.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_pieces(tokenized_pieces(read_table(spark, data_dir, "documents"), folder))
