from staylens.llm.decontamination import benchmark_hits, drop_contaminated, find_phrases
from tests.llm.texts import ODD_TEXTS, documents, prose, words


def expected(texts, items):
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9)) if found else []:
            windows.setdefault(tuple(found[i : i + 10]), set()).add(item)
    hits = {}
    for doc, text in enumerate(texts):
        found, hit, named = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    named |= owners - {None}
        if hit:
            hits[doc] = (len(hit), sorted(map(str, named)))
    return hits


def test_hits_match_plain_search(spark):
    items = [(i, prose(15 + i, 100 + i)) for i in range(12)]
    items += [(12, None), (13, ""), (14, "Ünïque phrase"), (None, prose(20, 131)), (3, items[3][1]), (15, items[3][1])]
    quote = lambda i: items[i][1]
    texts = [
        *ODD_TEXTS,
        prose(60, 1),
        prose(30, 2) + "; " + quote(0).upper().replace(" ", " - ") + prose(30, 3),
        quote(3)[: len(quote(3)) // 2],
        quote(1) + " " + quote(1) + " " + quote(2),
        "an Ünïque, PHRASE and ünïque phrase, but not ÜNÏQUE phrase",
        quote(15),
        " ".join(words(quote(5))[:9]),
        "x " * 3000 + quote(6),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_hit, r["items"]) for r in benchmark_hits(docs, benchmark).collect()}
    assert found == expected(texts, items) and len(found) > 5

    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - set(found)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_phrases_too_large_to_send_are_found_alike(spark):
    # Each phrase's rarest word is in every text, many times.
    texts = documents(spark, [f"{'the of ' * 200}the the {i}" for i in range(200)])
    phrases = spark.createDataFrame([("of the the", 3), ("the of the of", 4), ("of of", 2)], "phrase string, size int")
    ways = [find_phrases(texts, phrases, broadcast_bytes=size) for size in (0, 1 << 20)]
    found = [sorted(map(tuple, way.collect())) for way in ways]
    assert found[0] == found[1] and len(found[0]) == 200 * (1 + 199)
    plans = [way._jdf.queryExecution().toString() for way in ways]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [False, True]
