import math
import re

from pyspark.sql import functions as F

from staylens.llm.secret_scan import WINDOW, document_secrets, peak_entropy
from tests.llm.texts import ODD_TEXTS, documents, prose

# All credentials here are made up for the test.
HEX = "0123456789abcdef01234567"
RANDOM = "Zk3vQ9xTb7LmW2cYh5RnJ8pD"
KEY = "AKIA" + "Q3XB7ZT2" * 2


def expected(text):
    """Spans of known formats by plain regular expressions."""
    kinds = (
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
        ("access", r"AKIA[A-Z0-9]+", 20, 0),
        ("hex", r"[0-9a-f]+", 24, 0),
    )
    spans = [
        (m.start(), i, m.end(), kind)
        for i, (kind, pattern, least, group) in enumerate(kinds)
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_spans_match_plain_search(spark, tmp_path):
    texts = [
        *ODD_TEXTS,
        f'é🙂 password = "hunter22" and TOKEN:{HEX}',
        "secret=token:abcdefgh token=token=abcdef password: abc",
        f"{KEY} {KEY[:19]} x{KEY}{KEY} {HEX[:23]} {HEX * 3}",
        " ".join(f"{i:030x}" for i in range(700)),
        prose(200, 1),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    known = [[s for s in r.spans.split(",") if s and not s.startswith("entropy")] for r in rows]
    assert known == [expected(t) for t in texts]
    assert rows[10].n_hex == 700 and rows[7].n_assign == 2


def test_random_strings_are_found_and_allowed_ones_are_not(spark, tmp_path):
    allowed = ["Donaudampfschifffahrtsgesellschaft", "123e4567-e89b-12d3-a456-426614174000", "path/to/some/long/name_2024/file"]
    allowed += ["EXAMPLE" + RANDOM, f"{RANDOM[:9]}-example", "zzzz1111zzzz1111zzzz1111", "3141592653589793238462"]
    documents(spark, [f"see {RANDOM}, or", f"key: {RANDOM} token={RANDOM}", *allowed]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = [r.spans for r in document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert rows == ["entropy:4:28", "entropy:5:29,assign:30:60", *[""] * len(allowed)]


def test_secrets_joined_to_others_or_to_sample_names_are_found(spark, tmp_path):
    secret = "wJ4lrXUt9nFEMI7K2MDENGbPxRfiCY3q8AkZ5vTs"
    texts = [f"{KEY}/{secret}", f"id sample_key/{secret} ", f"{RANDOM}/{HEX}/{secret}", f"{secret}/{KEY}"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = [r.spans for r in document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert rows == ["access:0:20,entropy:20:61", "entropy:9:54", "entropy:0:25,hex:25:49,entropy:49:90", "entropy:0:41,access:41:61"]
    none = documents(spark, []).withColumn("spans", F.lit(""))
    none.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_secrets(spark, f"{tmp_path}/none").isEmpty()


def test_peak_entropy_matches_counting_each_window(spark):
    strings = [RANDOM, "a" * 30, "ab" * 15, "a" * 20 + RANDOM, "short"]

    def plain(s):
        windows = [s[i : i + WINDOW] for i in range(len(s) - WINDOW + 1)]
        return max((-sum(w.count(c) / WINDOW * math.log2(w.count(c) / WINDOW) for c in set(w)) for w in windows), default=0)

    found = spark.createDataFrame([(s,) for s in strings], "s string").select("s", peak_entropy(F.col("s")).alias("bits"))
    assert all(abs(r.bits - plain(r.s)) < 1e-9 for r in found.collect())
