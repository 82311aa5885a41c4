from collections import Counter, defaultdict

from staylens.llm.sharding import _range_of, assign_shards, document_shards, range_boundaries
from tests.llm.texts import ODD_TEXTS, documents, prose


def placed(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_shards(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def test_shards_are_equal_in_bytes_and_keep_copies_together(spark, tmp_path):
    texts = [*ODD_TEXTS, *[prose(20 + i % 90, i % 1500) for i in range(3000)]]
    rows = placed(spark, tmp_path, texts)
    sizes, shards = Counter(), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r["size"]
        shards[texts[r.doc_id]].add(r.shard)
    mean = sum(sizes.values()) / 16
    assert len(sizes) == 16 and all(abs(s - mean) < 0.05 * mean for s in sizes.values())
    assert sum(len(s) > 1 for s in shards.values()) == 0


def test_one_text_that_fills_half_the_table_is_divided(spark, tmp_path):
    rows = placed(spark, tmp_path, [prose(40, 0)] * 2000 + [prose(40, i) for i in range(1, 2000)])
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_empty_table_and_more_shards_than_rows(spark, tmp_path):
    records = spark.createDataFrame([(1, 1, 5), (2, 1, 5), (2, 1, 5)], "group long, tie long, size long")
    assert assign_shards(records).count() == 3
    assert assign_shards(records.limit(0)).count() == 0


def test_no_range_gathers_all_records_without_text(spark):
    # A third of the records are copies of a record of one byte.
    records = spark.range(30000).selectExpr("IF(id % 3 = 0, 5, xxhash64(id)) AS `group`", "id AS tie", "IF(id % 3 = 0, 1, 1000) AS size")
    boundaries = range_boundaries(records, 100)
    parts = records.groupBy(_range_of(boundaries).alias("part")).agg({"*": "count", "size": "sum"}).collect()
    assert sum(r["count(1)"] for r in parts) == 30000
    assert max(r["count(1)"] for r in parts) < 5 * 30000 / 100
    assert max(r["sum(size)"] for r in parts) < 5 * 20_010_000 / 100
