import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staylens.llm import lm_scoring
from staylens.llm.text_blocks import blocks
from tests.llm.texts import ODD_TEXTS, documents, prose


def ppm(text: bytes, counts: dict[bytes, Counter]) -> float:
    """log10 of the text's probability, byte by byte with escapes and exclusion."""
    history, total = b"\xff" * lm_scoring.ORDER, 0.0
    for symbol in text + b"\xff":
        context = next(c for c in (history[i:] for i in range(lm_scoring.ORDER + 1)) if c in counts)
        excluded, chance = set(), 1.0
        while True:
            seen = {s: n for s, n in counts[context].items() if s not in excluded}
            open_end = len(set(counts[context]) | excluded) < 256
            weight = sum(seen.values()) + len(seen) * open_end
            if symbol in seen:
                chance *= seen[symbol] / weight
                break
            chance *= len(seen) / weight if weight else 1
            excluded |= set(seen)
            if not context:
                chance /= 256 - len(excluded)
                break
            context = context[1:]
        total += math.log10(chance)
        history = (history + bytes([symbol]))[1:]
    return total


@pytest.mark.parametrize("common_grams", [lm_scoring.COMMON_GRAMS, 400])
def test_scores_match_a_plain_model_that_keeps_every_context(spark, monkeypatch, common_grams):
    monkeypatch.setattr(lm_scoring, "COMMON_GRAMS", common_grams)
    training = [prose(1500, i) for i in range(8)] + ["", "Zz", "zephyr quartz"]
    texts = [*ODD_TEXTS, prose(60, 50), training[0].upper(), "q" * 2000, "Zephyr quartz"]
    counts: dict[bytes, Counter] = {}
    for text in training:
        data = b"\xff" * 5 + text.lower().encode() + b"\xff"
        for at in range(5, len(data)):
            for start in range(at - 5, at + 1):
                counts.setdefault(data[start:at], Counter())[data[at]] += 1
    words = Counter(w for t in training for w in [*t.lower().split(), None])
    rows = lm_scoring.score_texts(documents(spark, texts), documents(spark, training)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        tokens = [*filter(None, re.split(r"[\x20\x09-\x0D]+", lowered)), None]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(words[w] > 0 for w in tokens))
        base = sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in tokens)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(ppm(lowered.encode(), counts), rel=1e-4)


def test_unlike_text_is_less_likely_and_no_training_is_uniform(spark):
    docs = documents(spark, [prose(100, 1), "".join(reversed(prose(100, 1)))])
    usual, odd = lm_scoring.score_texts(docs, documents(spark, [prose(300, i) for i in range(9, 40)])).orderBy("doc_id").collect()
    assert usual.score > 0.8 * odd.score
    untrained = lm_scoring.score_texts(docs, docs.limit(0)).first()
    assert untrained.n_known == 0 and untrained.train_tokens == 0
    assert lm_scoring.score_texts(docs.limit(0), docs).count() == 0


def test_every_context_gives_a_distribution():
    (block,) = blocks(pa.array([prose(300, 3)]), edges=lm_scoring.ORDER)
    grams, counts = np.unique(lm_scoring._grams(block).view("int64"), return_counts=True)
    levels = []
    for order in range(lm_scoring.ORDER + 1):
        found, at = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        levels.append((found, np.bincount(at, counts)))
    # Contexts of every length, as zero bytes stand before the shorter ones.
    contexts = np.unique(np.concatenate([(grams >> 8) & ((1 << 8 * size) - 1) for size in range(lm_scoring.ORDER + 1)]))
    scores = lm_scoring.gram_scores(((contexts[:, None] << 8) + np.arange(256)).ravel(), levels)
    assert np.allclose((10.0**scores).reshape(-1, 256).sum(1), 1)


def test_grams_are_worked_through_in_whole_endings():
    # A third of the rows share one ending, as after a very common word.
    draw = np.random.default_rng(1)
    endings = np.sort(np.where(draw.random(9000) < 0.3, 77, draw.integers(0, 300, 9000)))
    keys, counts = (endings << 8) + draw.integers(0, 256, 9000), draw.integers(0, 5, 9000)
    table = pa.table({"key": keys, "count": counts})
    for most in (1, 100, 5000, 10**6):
        parts = list(lm_scoring._whole_endings(table.to_batches(max_chunksize=64), most))
        assert np.array_equal(np.concatenate([k for k, _ in parts]), keys)
        assert np.array_equal(np.concatenate([c for _, c in parts]), counts)
        assert sum(len(np.unique(k >> 8)) for k, _ in parts) == len(np.unique(endings))
        assert max(len(k) for k, _ in parts) < max(most, 2800) + 2800 and (len(parts) > 1) == (most < 9000)
    assert list(lm_scoring._whole_endings(iter([]))) == []
