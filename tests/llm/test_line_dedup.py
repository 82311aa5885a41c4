from staylens.llm.line_dedup import drop_boilerplate
from tests.llm.texts import documents, prose


def test_lines_go_where_their_site_repeats_them(spark):
    menu = "Home | About"
    pages = [f"{menu}\n{prose(20, i)}\n\n  {menu} " for i in range(10)]
    copies = [prose(40, 99)] * 6
    elsewhere = [f"{menu}\n{prose(20, 50 + i)}" for i in range(2)] + [prose(20, 70 + i) for i in range(20)]
    odd = [None, "", " ", menu]
    texts = [*pages, *copies, *elsewhere, *odd, menu]
    sources = ["a"] * 16 + ["b"] * 22 + ["a"] * 4 + [None]
    docs = documents(spark, texts, sources).selectExpr("*", "'x' AS host", "1 AS lines")
    cleaned = drop_boilerplate(docs)
    assert cleaned.columns == docs.columns
    found = [r.text for r in cleaned.orderBy("doc_id").collect()]
    assert found[:10] == [f"{prose(20, i)}\n" for i in range(10)]
    assert found[10:38] == [*copies, *elsewhere]
    assert found[38:] == [None, "", " ", "", menu]
    assert drop_boilerplate(docs.limit(0)).count() == 0
