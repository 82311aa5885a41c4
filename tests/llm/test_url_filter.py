from staylens.llm.url_filter import RULES, CharacterModel, best_threshold, judge_urls


def test_addresses_and_longest_rule(spark):
    urls = {
        None: ("", "", None, "block"),
        "no address": ("", "", None, "block"),
        "http://A.Example.ORG/en/17?x=/": ("a.example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/2": ("notexample.org", "/es/2", "org/", "allow"),
        "https://shop.com/de/a://b": ("shop.com", "/de/a://b", "com/de/", "block"),
        "http://x.com/fr/1": ("x.com", "/fr/1", "com/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rows = judge_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(urls.values())
    assert judge_urls(pages.limit(0)).count() == 0


def test_model_tells_unseen_urls_apart(spark):
    good = [f"http://news{i}.com/fr/story-{i * 7}.html" for i in range(300)]
    bad = [f"http://win{i}.com/de/casino-{i * 7}.php" for i in range(300)]
    unseen = [f"http://news{i}.net/x/story-{i}.html" for i in range(400, 440)]
    unseen += [f"http://win{i}.net/x/casino-{i}.php" for i in range(400, 440)]
    pages = spark.createDataFrame(list(enumerate(good + bad + unseen)), "page_id long, url string")
    verdicts = [r.verdict for r in judge_urls(pages, RULES).orderBy("page_id").collect()][600:]
    assert verdicts.count("allow") == 40 and set(verdicts[:40]) == {"allow"}


def test_model_is_a_distribution_and_threshold_separates():
    model = CharacterModel(["abca", "abcb"])
    seen = sum(model.probability("  abc" + c) for c in "abc\n ")
    assert seen < 1 < seen + 4096 * model.probability("  abcz")
    assert best_threshold([1.0, 2.0], [-1.0, 0.5]) == 0.75
    assert best_threshold([], [1.0]) == 0
