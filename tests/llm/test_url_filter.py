import math
from itertools import pairwise, product
from random import Random
from urllib.parse import urlsplit

import pytest

from haberdash.llm.queries import URL_RULES, url_verdicts
from haberdash.llm.segmentation import count_words, segment_names, viterbi
from haberdash.llm.url_filter import (
    SEED_WORDS,
    bootstrap_url_model,
    classify_urls,
    train_url_model,
)
from tests.llm.texts import stored, make_df, with_conflicting_columns
from tests.support.tables import collect_rows, values

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id bigint, url string"

# All hosts in this file are synthetic.
SHADY = ["casino", "bonus", "sex", "pills"]
DECENT = ["essex", "garden", "school", "recipes"]
COMMON_WORDS = ["best", "online", "my", "the", "news", "test"]


@pytest.fixture(scope="module")
def model(spark):
    counts = [(word, 50) for word in SHADY + DECENT + COMMON_WORDS]
    lexicon_df = make_df(spark, counts, "word string, count bigint")
    labelled_urls = [
        (f"https://{prefix}{word}.test/news", word in SHADY)
        for prefix, word in product(COMMON_WORDS[:3], SHADY + DECENT)
    ]
    labelled_urls += [("https://thecasino.test/", None), (None, False)]
    return train_url_model(
        make_df(spark, labelled_urls, "url string, blocked boolean"), lexicon_df
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_optimal_segmentation(seed):
    rng = Random(seed)
    vocabulary = ("".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(6))
    counts = {word: rng.randint(1, 99) for word in vocabulary}
    name = "".join(rng.choices("ab", k=9))

    def score(words):
        return sum(
            math.log(counts.get(word, 10.0 ** -len(word)) / 500) for word in words
        )

    segmentations = (
        [0, *(i for i in range(1, 9) if mask >> i & 1), 9] for mask in range(0, 512, 2)
    )
    best_score = max(
        score(name[a:b] for a, b in pairwise(boundaries))
        for boundaries in segmentations
    )
    words = viterbi(name, counts.items(), math.log(500))
    assert "".join(words) == name and score(words) == pytest.approx(best_score)


def test_unseen_hosts_are_classified_by_their_words(spark, model):
    urls = [
        "thecasinobonus.test",
        "essexschool.test",
        "theessex.test",
        "the.test/BestPills/7",
    ]
    pages_df = make_df(
        spark, [(n, f"http://{url}") for n, url in enumerate(urls)], PAGES_SCHEMA
    )
    verdicts = collect_rows(
        classify_urls(pages_df, make_df(spark, [], RULES_SCHEMA), model).orderBy(
            "page_id"
        )
    )
    assert [row["verdict"] for row in verdicts] == ["block", "allow", "allow", "allow"]
    spam_word_weight = math.log((3 / 48 + 1 / 96) / (1 / 96))
    assert verdicts[0]["block_score"] == pytest.approx(
        math.log(13 / 14) + 2 * spam_word_weight
    )


def test_detects_spam_word_after_long_unknown_prefix(spark, model):
    rows = [(n, f"http://{'q' * n}casino.test") for n in (*range(55, 66), 5_000)]
    verdicts_df = classify_urls(
        make_df(spark, rows, PAGES_SCHEMA), make_df(spark, [], RULES_SCHEMA), model
    )
    assert values(verdicts_df, "verdict") == ["block"] * len(rows)


def test_long_words_are_counted_and_segmented(spark):
    long_word = "donaudampfschifffahrtsgesellschaft"
    lexicon_df = count_words(
        make_df(spark, [(f"die {long_word} {long_word[:25]}x",)], "text string")
    )
    names_df = make_df(spark, [(f"die{long_word}die",)], "name string")
    assert values(segment_names(names_df, lexicon_df), "words") == [
        ["die", long_word, "die"]
    ]


def test_applies_longest_matching_rule_to_each_page(spark, sample):
    expected = []
    for page in stored(sample, "pages"):
        url = urlsplit(page["url"])
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in URL_RULES
            if f".{url.netloc.lower()}".endswith(f".{host}")
            and url.path.startswith(path)
        ]
        if matching_rules:
            expected.append(
                (
                    page["page_id"],
                    url.netloc.lower(),
                    url.path,
                    *max(matching_rules)[1:],
                )
            )
    matched_df = url_verdicts(spark, sample).dropna(subset="rule")
    assert (
        values(matched_df, "page_id", "host", "path", "rule", "verdict")
        == sorted(expected)
        != []
    )


def test_longest_matching_rule_overrides_model(spark, model):
    long_host = "a." * 20_000 + "b" * 20_000 + ".org"
    cases = [
        ("https://casino.ORG/x?y#z", "casino.org", "/x", "org/", "allow"),
        ("https://casino.org", "casino.org", "", None, "block"),
        (
            "http://a.example.org/es/1",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("x://com/de/://y", "com", "/de/://y", "com/de/", "block"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("http://a.com:80?/de/", "a.com:80", "", None, "allow"),
        ("http://tie.net/\n", "tie.net", "/\n", "tie.net", "block"),
        (f"http://{long_host}/", long_host, "/", "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_id = [
        (None, *cases[0]),
        *((n, *case) for n, case in enumerate(cases) for _ in "12"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [row[:2] for row in cases_with_id], PAGES_SCHEMA)
    )
    extra_rules = [("allow", "tie.net", None), ("block", "Tie.net", "")]
    extra_rules += [(None, "com", "/"), ("block", None, "")]
    verdicts_df = classify_urls(
        pages_df, make_df(spark, [*URL_RULES, *extra_rules], RULES_SCHEMA), model
    )
    actual = values(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == [(page_id, *rest) for page_id, _, *rest in cases_with_id]


def test_blocks_only_spam_hosts_without_matching_rule_or_labels(spark, sample):
    corpus_dir = sample.replace("sf0.01", "sf0.1")
    verdicts = collect_rows(url_verdicts(spark, corpus_dir))
    assert len(verdicts) == len(stored(corpus_dir, "pages"))
    model_verdicts = [row for row in verdicts if row["rule"] is None]
    assert {row["verdict"] for row in model_verdicts} == {"allow", "block"}
    assert all(
        (row["verdict"] == "block") == ("-" in row["host"]) for row in model_verdicts
    )


def test_model_bootstrapped_from_page_text_outperforms_seed_words(spark):
    rng = Random(0)
    gambling_words = ["jackpot", "lucky", "roulette", "spins", "casino"]
    sites = [
        (f"http://{prefix}{first}{second}.test/", words is gambling_words, words)
        for words in (gambling_words, DECENT)
        for prefix, first, second in product(COMMON_WORDS[:3], words, words)
    ]
    rng.shuffle(sites)
    train_sites = sites[:80]
    holdout_sites = sites[80:]

    def generate_html(is_spam: bool, words: list[str]) -> str:
        seed_words = ["poker", "slots"] * 3 if is_spam else ["poker"]
        return (
            f"<p>{' '.join(rng.choices(words + COMMON_WORDS, k=80) + seed_words)}</p>"
        )

    crawl_rows = [(url, generate_html(*site)) for url, *site in train_sites] + [
        ("http://my.test/", None)
    ]
    bootstrapped_model = bootstrap_url_model(
        with_conflicting_columns(make_df(spark, crawl_rows, "url string, html string"))
    )
    holdout_df = make_df(
        spark, [(n, site[0]) for n, site in enumerate(holdout_sites)], PAGES_SCHEMA
    )
    verdicts = values(
        classify_urls(holdout_df, make_df(spark, [], RULES_SCHEMA), bootstrapped_model),
        "page_id",
        "verdict",
    )
    labels = [is_spam for _, is_spam, _ in holdout_sites]
    baseline_predictions = [
        any(word in url for word in SEED_WORDS) for url, *_ in holdout_sites
    ]
    assert [verdict == "block" for _, verdict in verdicts] == labels
    assert sum(
        prediction == is_spam
        for prediction, is_spam in zip(baseline_predictions, labels)
    ) < 0.7 * len(labels)


def test_empty_input_returns_no_rows(spark):
    pages_df = with_conflicting_columns(
        make_df(spark, [], f"{PAGES_SCHEMA}, html string")
    )
    assert (
        classify_urls(
            pages_df, make_df(spark, [], RULES_SCHEMA), bootstrap_url_model(pages_df)
        ).count()
        == 0
    )
