import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from staylens.llm.manifest import FANOUT, document_manifest, folded, with_proofs
from tests.llm.texts import ODD_TEXTS, SCHEMA


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of the nodes, and for each the hashes left and right of its way up."""
    steps, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        families = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        for way, place in zip(steps, places):
            family, slot = families[place // FANOUT], place % FANOUT
            way.append(("".join(family[:slot]), "".join(family[slot + 1 :])))
        nodes, places = [digest("".join(f)) for f in families], [p // FANOUT for p in places]
    return nodes[0], steps


def fold(node: str, steps: list[tuple[str, str]]) -> str:
    for left, right in steps:
        node = digest(left + node + right)
    return node


def expected(rows: list[tuple]) -> dict[int, tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(r for r in rows if r[3] == s) for s in sources}
    trees = {s: climb([leaf(r, r[1]) for r in members[s]]) for s in sources}
    root, upper = climb([trees[s][0] for s in sources])
    found = {}
    for source, above in zip(sources, upper):
        subroot, steps = trees[source]
        for row, way in zip(members[source], steps):
            text = row[1]
            if text and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            path = way + above
            proof = digest("".join(left + right for left, right in path))
            end = fold(leaf(row, text), path)
            found[row[0]] = (leaf(row, row[1]), subroot, root, proof, end, end == root)
    return found


@pytest.mark.parametrize("sizes", [[1], [16], [1, 2, 17, 300], [1] * 40])
def test_manifest_matches_a_plain_tree(spark, tmp_path, sizes):
    names = [None, "", "é", "a.org", *[f"s{i}" for i in range(40)]][: len(sizes)]
    places = [name for name, size in zip(names, sizes) for _ in range(size)]
    texts = [*ODD_TEXTS, "Some Text", "x" * 100_000]
    rows = [(i * 7 % 1009, texts[i % len(texts)], None if i % 3 else "en", s, None if i % 4 else i) for i, s in enumerate(places)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_manifest(spark, str(tmp_path)).collect()}
    assert got == expected(rows)


def test_repeated_rows_missing_order_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (None, "a", 2), (2, None, 3)], "at int, branch string, merkle int")
    proven = with_proofs(rows, "branch", "at", F.sha2(F.coalesce(F.col("at"), F.lit(0)).cast("string"), 256)).collect()
    assert sorted((r["at"] or 0, r.branch or "") for r in proven) == [(0, "a"), (1, "a"), (1, "a"), (2, "")]
    nodes = [digest("2"), digest("".join(map(digest, "011")))]
    assert {r.merkle.root for r in proven} == {digest("".join(nodes))}


def test_changed_row_fails_and_empty_table_is_empty(spark):
    rows = spark.range(50).withColumn("group", F.lit("g"))
    proven = with_proofs(rows, "group", "id", F.sha2(F.col("id").cast("string"), 256))
    ends = folded(F.sha2(F.when(F.col("id") == 7, "8").otherwise(F.col("id").cast("string")), 256), F.col("merkle.steps"))
    assert [r.id for r in proven.where(ends != F.col("merkle.root")).collect()] == [7]
    assert with_proofs(rows.limit(0), "group", "id", F.lit("x")).isEmpty()
