import re
from collections import Counter

from staylens.llm import quality_rules
from tests.llm.texts import ODD_TEXTS, SCHEMA, documents, prose


def counted(text):
    """The measures by plain Python."""
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(found),
        sum(map(len, found)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_plain_python(spark):
    loop = "one two three four five six seven eight nine "
    texts = [*ODD_TEXTS, prose(500, 1), loop * 3, "x " * 40, "#a\n#a\n\n b|c\n#a", prose(30, 2) + loop + prose(30, 3) + loop]
    rows = quality_rules.with_quality_measures(documents(spark, texts)).select("doc_id", "quality.*").collect()
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {i: counted(t) for i, t in enumerate(texts)}


def test_keeps_prose_and_drops_noise(spark):
    noise = [prose(100, 4).replace(" ", "### "), "buy now " * 50, "too short", " ".join(f"{n}zz" for n in range(90))]
    docs = documents(spark, [*ODD_TEXTS, *noise, prose(100, 5), prose(100, 5), prose(2000, 6)]).selectExpr("*", "1 AS quality")
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [11, 12, 13]
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def test_stop_words_are_asked_for_only_in_listed_languages(spark):
    # Made-up sentences without any listed stop word.
    text = " ".join(f"слово{i} tekst{i}" for i in range(40))
    rows = [(i, text, lang, "site", len(text)) for i, lang in enumerate(["ru", "pl", None, "en", "DE-at"])]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
