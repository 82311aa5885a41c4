from collections import Counter, defaultdict
from itertools import combinations
from math import log
from pathlib import Path

import numpy as np

from staylens.llm import near_duplicates
from staylens.llm.components import connected_components
from staylens.llm.near_duplicates import (
    band_keys,
    departures,
    keep_one_of_each_class,
    links_between_classes,
    near_duplicate_classes,
    typical,
    weighted_jaccard,
)
from tests.llm.texts import ODD_TEXTS, documents, edited, prose, words


def weighted_shingles(texts):
    """Each text's shingles with count times inverse document frequency, found without the library."""
    counts = [Counter(zip(*[words(t)[k:] for k in range(5)])) for t in texts]
    frequency, total = Counter(s for c in counts for s in c), len(texts) + near_duplicates.PRIOR_DOCUMENTS
    idf = lambda s: 1 + round(8 * log(total / frequency[s])) / 8
    return [Counter({s: n * idf(s) for s, n in c.items()}) for c in counts]


def similarity(a, b):
    return (a & b).total() / (a | b).total()


def test_copies_and_near_copies_make_classes(spark):
    groups = [[prose(300, i), prose(300, i), edited(prose(300, i), 150, i), edited(prose(300, i), 150, i + 50)] for i in range(8)]
    half = prose(150, 0) + prose(150, 77)
    texts = [*[t for g in groups for t in g], half, *ODD_TEXTS, "Same, same!"]
    rows = near_duplicate_classes(documents(spark, texts)).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == len(texts)
    assert [classes[i] for i in range(32)] == [i - i % 4 for i in range(32)]
    assert [classes[i] for i in range(32, 41)] == [32, 33, 34, 35, 36, 37, 38, 38, 38]


def test_a_large_group_of_near_copies_is_one_class(spark):
    original = prose(400, 5)
    texts = [edited(original, 250, i) for i in range(150)] + [original] + [prose(100, 1000 + i) for i in range(50)]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert {found[i] for i in range(151)} == {0}
    assert all(found[i] == i for i in range(151, 201))


def test_no_link_is_lost_in_groups_of_loose_copies(spark):
    texts = [edited(prose(200, g), 45, 10 * g + i) for g in range(40) for i in range(6)]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    shingles = weighted_shingles(texts)
    expected = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if a // 6 == b // 6 and (shingles[a] & shingles[b]).total() >= 0.8 * (shingles[a] | shingles[b]).total():
            low, high = sorted((expected[a], expected[b]))
            expected = [low if c == high else c for c in expected]
    assert 40 < len(set(expected)) < len(texts)
    assert [found[i] for i in range(len(texts))] == expected


def test_a_shingle_weighs_less_the_more_documents_have_it(spark):
    # All share a long passage, so plain counts would find each two alike.
    texts = [prose(100, 1) + prose(12, 50 + i) for i in range(100)]
    plain, shingles = [Counter(zip(*[words(t)[k:] for k in range(5)])) for t in texts], weighted_shingles(texts)
    assert similarity(*plain[:2]) >= 0.8 > similarity(*shingles[:2])
    expected = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if similarity(shingles[a], shingles[b]) >= 0.8:
            low, high = sorted((expected[a], expected[b]))
            expected = [low if c == high else c for c in expected]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert len(set(expected)) > 50 and [found[i] for i in range(len(texts))] == expected


def test_rare_shingles_weigh_their_full_inverse_document_frequency(spark):
    frequencies = np.array([1, 2, 30, 5000, 1_000_000])
    steps = near_duplicates.weight_steps(frequencies, 1_000_000)
    assert np.abs(steps / near_duplicates.WEIGHT_STEPS - np.log(1_001_000 / frequencies)).max() <= 1 / 16
    # Seven words of its own set each page apart from a passage that all have.
    texts = [prose(100, 1) + "".join(f" {letter}{i}" for letter in "abcdefg") for i in range(100)]
    assert near_duplicate_classes(documents(spark, texts)).select("class_id").distinct().count() == 100


def test_near_copies_are_found_among_pages_with_one_template(spark):
    # Pages of a site share four fifths of their text, and each has one near copy.
    pages = [prose(200, site) + prose(50, 100 + 20 * site + page) for site in range(8) for page in range(20)]
    texts = [t for i, page in enumerate(pages) for t in (page, edited(page, 55, i))]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    shingles = weighted_shingles(texts)
    alike = lambda a, b: similarity(shingles[a], shingles[b])
    assert max(alike(i, i + 2) for i in range(0, 38, 2)) < 0.75
    copies = [i for i in range(0, len(texts), 2) if alike(i, i + 1) >= 0.8]
    assert len(copies) == 78 and [i for i in copies if found[i] != found[i + 1]] == []


def test_no_near_copy_is_lost_on_large_sites(spark):
    pages = [prose(160, site) + prose(45, 1000 + 60 * site + page) for site in range(5) for page in range(60)]
    texts = [t for i, page in enumerate(pages) for t in (page, edited(page, 55, i))]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    shingles = weighted_shingles(texts)
    alike = lambda a, b: similarity(shingles[a], shingles[b])
    copies = [i for i in range(0, len(texts), 2) if alike(i, i + 1) >= 0.8]
    assert len(copies) == 121 and [i for i in copies if found[i] != found[i + 1]] == []
    assert len(set(found.values())) >= 250


def test_buckets_compared_whole_and_divided_give_the_same_classes(spark, monkeypatch):
    pages = [prose(160, site) + prose(45, 1000 + 60 * site + page) for site in range(2) for page in range(30)]
    docs = documents(spark, [t for i, page in enumerate(pages) for t in (page, edited(page, 70, i))])
    whole = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    monkeypatch.setattr(near_duplicates, "TASK_DOCUMENTS", 0)
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == whole
    assert 60 <= len(set(whole.values())) < 80


def test_pages_of_one_site_need_little_room(spark):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    room = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    pages, before = [prose(160, 1) + prose(45, 1000 + page) for page in range(300)], room()
    assert near_duplicate_classes(documents(spark, pages)).select("class_id").distinct().count() == 300
    assert room() - before < sum(len(page) for page in pages)


def test_links_join_all_classes_that_are_alike():
    draw = np.random.default_rng(5)
    bases = [draw.integers(0, 2**63, 60, dtype=np.uint64) for _ in range(4)]
    keys = [np.unique(np.append(bases[i % 4][draw.random(60) > 0.07], draw.integers(0, 2**63, 3, dtype=np.uint64))) for i in range(40)]
    copies = [(k, draw.choice([1.5, 2.0], 1).repeat(len(k))) for k in keys]
    classes = np.arange(40) // 8 * 8 + np.arange(40) % 4
    links = links_between_classes(copies, classes, 0.8)
    assert all(weighted_jaccard(copies[a], copies[b]) >= 0.8 for a, b in links)

    def joined(pairs):
        labels = classes.copy()
        for a, b in pairs:
            labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
        return labels.tolist()

    assert joined(links) == joined((a, b) for a, b in combinations(range(40), 2) if weighted_jaccard(copies[a], copies[b]) >= 0.8)
    assert len(links) == len(set(classes)) - len(set(joined(links))) > 0


def test_documents_are_alike_only_if_they_depart_by_little_or_in_the_same_way():
    draw = np.random.default_rng(8)
    base, copies = np.arange(100, dtype=np.uint64), []
    for i in range(60):
        keys = np.append(base[draw.random(100) > 0.08], draw.integers(100, 160, draw.integers(0, 25), dtype=np.uint64))
        found, counts = np.unique(keys, return_counts=True)
        copies.append((found, counts * draw.choice([1.5, 2.0], len(found))))
    usual = typical(copies[:9])
    medians = {k: np.median([dict(zip(*copy)).get(k, 0) for copy in copies[:9]]) for copy in copies[:9] for k in copy[0]}
    assert dict(zip(*usual)) == {k: m for k, m in medians.items() if m}
    outcomes = Counter()
    for a, b in combinations(copies, 2):
        ways = [dict(zip(*departures(x, usual))) for x in (a, b)]
        excess = sum(sum(w.values()) - x[1].sum() / 9 for w, x in zip(ways, (a, b)))
        common = sum(min(ways[0][k], ways[1][k]) for k in ways[0].keys() & ways[1].keys())
        is_alike = weighted_jaccard(a, b) >= 0.8
        assert is_alike or excess > -1e-9
        assert not is_alike or common >= excess / 2 - 1e-9
        outcomes[is_alike, excess > 0] += 1
    assert outcomes[True, True] and outcomes[False, True]


def test_one_document_of_each_class_stays(spark):
    texts = [prose(100, 1), prose(100, 2), prose(100, 1), None, None]
    docs = documents(spark, texts).selectExpr("*", "7 AS class_id")
    extra = docs.where("doc_id = 1").union(docs.where("doc_id = 0").selectExpr("NULL", "text", "lang", "source", "n_chars", "7"))
    kept = keep_one_of_each_class(docs.union(extra))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 0), (False, 1), (False, 3), (False, 4), (True, None)]
    assert keep_one_of_each_class(docs.limit(0)).count() == 0


def test_bands_agree_as_often_as_the_similarity_says():
    draw = np.random.default_rng(3)
    agreed = []
    for _ in range(200):
        shared, a, b = (draw.integers(0, 2**63, n, dtype=np.uint64) for n in (80, 10, 10))
        keys = [band_keys(found, np.full(90, 2.0)) for found in (np.append(shared, a), np.append(shared, b))]
        agreed.append((keys[0] == keys[1]).mean())
    assert abs(np.mean(agreed) - 0.8**4) < 0.04


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        found[r.component].add(r.node)
    assert found == {0: set(range(41)), 100: set(range(100, 160))}
