"""Tables whose other columns have names that the operators use themselves keep them."""

from staylens.llm.packing import pack_pieces
from staylens.llm.sharding import assign_shards
from staylens.llm.url_filter import judge_urls


def clashing(spark, first, schema, names):
    return spark.createDataFrame([(*row, *names) for row in first], schema + "".join(f", {name} string" for name in names))


def test_other_columns_stay_as_they_are(spark):
    names = ["part", "before", "others", "number", "first", "at", "address", "component"]
    records = clashing(spark, [(i, i, 5) for i in range(20)], "group long, tie long, size long", names)
    pieces = clashing(spark, [(i, 0, 400, i) for i in range(20)], "doc_id long, piece int, length long, ids_crc32 long", names)
    pages = clashing(spark, [("http://a.org/x",), (None,)], "url string", [*names, "host"])
    for table, added, done in [
        (records, ["shard", "slot"], assign_shards(records)),
        (pieces, ["sequence_id", "offset"], pack_pieces(pieces)),
        (pages.drop("host"), ["host", "path", "rule", "score", "verdict"], judge_urls(pages)),
    ]:
        assert done.columns == [*table.columns, *added]
        assert sorted(map(str, done.drop(*added).collect())) == sorted(map(str, table.collect()))
