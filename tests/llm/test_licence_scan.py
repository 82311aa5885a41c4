from textwrap import fill

from pyspark.sql import functions as F

from staylens.llm.licence_scan import MIN_DICE, TEMPLATES, document_licences, licence_notices
from tests.llm.texts import ODD_TEXTS, documents, edited, prose, words


def test_notices_are_named_by_their_nearest_template(spark):
    texts = {
        "Licensed under the Apache License, version 2.0.": ["Apache-2.0"],
        "© 2020 Somebody. ALL RIGHTS RESERVED": ["proprietary"],
        "licensed under CC-BY-SA 4.0": ["CC-BY-SA-4.0"],
        f"{prose(50, 1)}\nThis work is licensed under the GNU General Public License, version 2.\nReleased under the MIT License.": [
            "GPL-2.0",
            "MIT",
        ],
        "The general public may ask for a licence under the usual terms": [],
        "Licensed under the terms that the two parties will have agreed on": [],
    }
    docs = documents(spark, [*texts, *ODD_TEXTS])
    rows = docs.select("doc_id", licence_notices(F.col("text")).alias("found")).orderBy("doc_id").collect()
    named = [[n.licence for n in r.found or []] for r in rows]
    assert named == [*texts.values(), *[[]] * len(ODD_TEXTS)]


def notices_of(spark, texts):
    docs = documents(spark, texts).select("doc_id", licence_notices(F.col("text")).alias("found"))
    return [r.found for r in docs.orderBy("doc_id").collect()]


def test_standard_wording_is_found_on_one_line_or_wrapped(spark):
    paragraphs = [(name, text) for name, text in TEMPLATES if len(words(text)) > 15]
    texts = [prose(30, i) + layout(text) + prose(30, i + 50) for i, (_, text) in enumerate(paragraphs) for layout in (str, commented)]
    assert [{n.licence for n in found} for found in notices_of(spark, texts)] == [{name} for name, _ in paragraphs for _ in (1, 2)]


def commented(text):
    return "\n" + fill(text, 60, initial_indent=" * ", subsequent_indent=" * ") + "\n"


def test_notices_match_a_comparison_of_every_stretch(spark):
    texts = [prose(20, i) + edited(text, 9, i) + " " + prose(20, i + 70) for i, (_, text) in enumerate(TEMPLATES * 2)]
    bigrams = lambda w: set(zip(w, w[1:]))
    for text, found in zip(texts, notices_of(spark, texts)):
        tokens, alike = words(text), []
        for number, (name, notice) in enumerate(TEMPLATES):
            wanted, size = bigrams(words(notice)), len(words(notice))
            for start in range(len(tokens) - size + 1):
                own = bigrams(tokens[start : start + size])
                if (dice := 2 * len(own & wanted) / (len(own) + len(wanted))) >= MIN_DICE:
                    alike.append((dice, size, -start, number, name))
        best = max(alike, default=None)
        assert (best and best[-1]) == (max((n.dice, n.end - n.start, -n.start, n.licence) for n in found)[-1] if found else None)


def test_empty_table_has_no_notices(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_licences(spark, str(tmp_path)).isEmpty()
