"""A Merkle manifest of a dataset: one root hash that stands for every row.

Rows are the leaves of one tree for each group (such as a source), and the groups'
roots are the leaves of a tree above them. Up to FANOUT nodes in a row share a
parent. Each level is a self-join: the first node of every family looks up its
siblings by their computed places, and emits the parent's hash. Going back down, each
row gets the hashes of the siblings along its way, so anyone can check that row
against the root without the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.expressions import ascii_lower, stored
from staylens.sources.tables import read_table

FANOUT = 16

_STEPS = "array<struct<left:string,right:string>>"
#: Low bits of a monotonically increasing id that number the rows of one partition.
_POSITION_BITS = 33


def sha256(text: Column) -> Column:
    """The text's SHA-256 in lower-case hexadecimal."""
    return F.sha2(text, 256)


def row_digest(values: list[Column]) -> Column:
    """One hash for a row: each value with its length in bytes before it, or ``-`` if it is NULL."""
    texts = [value.cast("string") for value in values]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _numbered(leaves: DataFrame) -> tuple[DataFrame, int]:
    """``leaves`` with ``at``, the place in their branch from 0, and the most leaves that a branch has.

    Sorting deals a large branch to several tasks. A row's place is that within its
    task, plus the branch's rows in tasks before; no task sees a whole branch.
    """
    ordered = leaves.orderBy("branch", "order", "digest").withColumn("row", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("part", F.shiftright("row", _POSITION_BITS)))
    earlier = Window.partitionBy("branch").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(
        ordered.groupBy("branch", "part")
        .agg(F.min("row").alias("first"), F.count("*").alias("rows"))
        .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    )
    most = runs.agg(F.max(F.col("before") + F.col("rows"))).first()[0] or 0
    at = F.col("row") - F.col("first") + F.col("before")
    return ordered.join(runs, ["branch", "part"]).select("branch", at.alias("at"), "digest", "item"), most


def _families(nodes: DataFrame) -> DataFrame:
    """Nodes that share a parent, as one row: ``branch``, the parent's place ``at`` and ``members`` in order."""
    slots = F.explode(F.sequence(F.lit(0), F.lit(FANOUT - 1)))
    firsts = nodes.where(F.col("at") % FANOUT == 0).select("branch", F.col("at").alias("first"), slots.alias("slot"))
    siblings = firsts.withColumn("at", F.col("first") + F.col("slot"))
    member = F.struct("slot", *[c for c in nodes.columns if c not in ("branch", "at")])
    return (
        nodes.join(siblings, ["branch", "at"])
        .groupBy("branch", (F.col("first") / FANOUT).cast("long").alias("at"))
        .agg(F.array_sort(F.collect_list(member), lambda a, b: a.slot - b.slot).alias("members"))
    )


def _is_top() -> Column:
    """The family is a single node with no other in its branch, so it needs no parent."""
    return (F.col("at") == 0) & (F.size("members") == 1)


def _levels(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The families of every level, leaves first; ``most`` is the largest branch's number of leaves."""
    levels = [stored(_families(nodes))]
    while most > 1:
        digest = sha256(F.array_join("members.digest", ""))
        levels.append(stored(_families(levels[-1].where(~_is_top()).select("branch", "at", digest.alias("digest")))))
        most = -(-most // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """Each ``branch`` with its root ``digest``."""
    tops = levels[0].where(_is_top()).select("branch", F.col("members")[0].digest.alias("digest"))
    for level in levels[1:]:
        tops = tops.union(level.where(_is_top()).select("branch", F.col("members")[0].digest))
    return tops


def _with_steps(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its ``steps`` to the root: ``branch``, ``top``, ``steps``, ``digest`` and ``item``.

    ``tops`` has for each branch its root (``top``) and the ``steps`` from there on.
    """
    above = None
    for level in reversed(levels):
        found = level.where(_is_top()).join(tops, "branch")
        if above is not None:
            parents = above.select("branch", "at", "top", "steps")
            found = found.unionByName(level.where(~_is_top()).join(parents, ["branch", "at"]))
        digests = F.col("members.digest")
        step = F.struct(
            F.array_join(F.slice(digests, 1, F.col("member.slot")), "").alias("left"),
            F.array_join(F.slice(digests, F.col("member.slot") + 2, F.lit(FANOUT)), "").alias("right"),
        )
        steps = F.when(_is_top(), F.col("steps")).otherwise(F.concat(F.array(step), "steps"))
        above = found.withColumn("member", F.explode("members")).select(
            "branch", (F.col("at") * FANOUT + F.col("member.slot")).alias("at"), "top", steps.alias("steps"), "member.*"
        )
    return above


def with_proofs(records: DataFrame, group: str, order: str, digest: Column) -> DataFrame:
    """Add ``merkle`` to every row: a struct of ``leaf``, ``subroot``, ``root`` and ``steps``.

    ``digest`` is a row's hash, its ``leaf``. Rows of one ``group`` make a tree in
    ascending ``order``, rows of equal order by their hash; its root is ``subroot``.
    Groups make the tree above in the order of their names' bytes, up to ``root``.
    NULL is a group of its own and comes first, as does a NULL order. ``steps`` has
    the hashes beside the row's way up, see ``folded``.

    All columns travel with the rows, so leave out long texts once they are hashed.
    Repeated rows are leaves each. A column named ``merkle`` is replaced. An empty
    table gives an empty result.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = records.select(name.alias("branch"), F.col(order).alias("order"), digest.alias("digest"), F.struct("*").alias("item"))
    levels = _levels(*_numbered(stored(leaves)))  # stored, or sorting would hash every row twice

    groups = _tops(levels).select(
        F.lit("").alias("branch"), F.col("branch").alias("order"), "digest", F.struct(F.col("branch").alias("name")).alias("item")
    )
    group_levels = _levels(*_numbered(groups))
    root = _tops(group_levels).select("branch", F.col("digest").alias("top"), F.array().cast(_STEPS).alias("steps"))
    named = _with_steps(group_levels, root).select(
        F.col("item.name").alias("branch"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "steps"
    )
    merkle = F.struct(F.col("digest").alias("leaf"), "top.subroot", "top.root", "steps").alias("merkle")
    kept = [F.col("item")[c].alias(c) for c in records.columns if c != "merkle"]
    return _with_steps(levels, stored(named)).select(*kept, merkle)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to along ``steps``; it is the manifest's root only if the row is unchanged."""
    return F.aggregate(steps, leaf, lambda digest, step: sha256(F.concat(step.left, digest, step.right)))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof, tried on texts of which about a fifth were put into lower case."""
    docs = read_table(spark, data_dir, "documents")
    fields = lambda text: [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text]
    altered = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    received = F.when(altered, row_digest(fields(ascii_lower(F.col("text")))))
    records = docs.select("doc_id", "source", row_digest(fields(F.col("text"))).alias("leaf"), received.alias("received"))
    proven = with_proofs(records, "source", "doc_id", F.col("leaf"))
    merkle = F.col("merkle")
    siblings = F.array_join(F.transform(merkle.steps, lambda step: F.concat(step.left, step.right)), "")
    return proven.select(
        "doc_id",
        "leaf",
        merkle.subroot.alias("subroot"),
        merkle.root.alias("root"),
        sha256(siblings).alias("proof_sha256"),
        folded(F.coalesce("received", "leaf"), merkle.steps).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
