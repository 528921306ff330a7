"""Tests for the toxicity segment search against a reference implementation, and the classifier on held-out labels.

The "toxic" words are made up for these tests.
"""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    random_text,
    read_rows,
)
from tests.support import assert_rows_equal, data_dir
from valuelink.llm import queries, toxicity

INSULTS = ["zorblax", "quonk", "wixxel", "jüzz"]
LABELS = "doc_id long, toxic int"


def reference_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    best = (offset + a, offset + b - 1, total)
    return [
        *reference_segments(scores[:a], offset),
        best,
        *reference_segments(scores[b:], offset + b),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    clean = [random_text(rng, rng.randint(20, 300)) for _ in range(400)]
    toxic = [
        " ".join(
            f"{random_text(rng, rng.randint(2, 40))} {rng.choice(INSULTS)}"
            for _ in range(3)
        )
        for _ in range(100)
    ]
    near_duplicates = [f"{toxic[0]} ba bystander ba {i}" for i in range(150)]
    texts = [*clean, *toxic, *near_duplicates, None, "unlabelled"]
    labels = [(doc_id, int(400 <= doc_id < 650)) for doc_id in range(651)]
    return toxicity.fit(
        make_documents(texts),
        make_df(labels * 2 + [(651, None), (None, 1), (400, 0), (0, 7)], LABELS),
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_finds_all_maximal_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert toxicity.find_maximal_segments(positive_steps) == reference_segments(scores)


def test_segment_search_is_linear_on_decreasing_prefix_sums():
    assert (
        len(
            toxicity.find_maximal_segments(
                (2 * step, -step, 1 - step) for step in range(300_000)
            )
        )
        == 300_000
    )


def test_near_duplicates_do_not_add_clean_words_to_lexicon(model):
    assert set(model.lexicon) == set(INSULTS)


def test_stems_match_unseen_forms_but_are_not_learned_from_a_single_word(spark):
    rng = random.Random(3)
    clean = [random_text(rng, 80) for _ in range(300)]
    multi_form = [
        f"{random_text(rng, 30)} grönk{i}a {random_text(rng, 3)} grönk{i}b {random_text(rng, 30)}"
        for i in range(40)
    ]
    single_form = [
        f"{random_text(rng, 30)} zorblax {random_text(rng, 3)} zorblax {random_text(rng, 30)}"
        for _ in range(40)
    ]
    labels_df = make_df([(doc_id, int(doc_id >= 300)) for doc_id in range(380)], LABELS)
    model = toxicity.fit(make_documents([*clean, *multi_form, *single_form]), labels_df)
    assert set(model.lexicon) == {"grönk*", "zorblax"}
    texts = ["GRÖNKISH ba grönked", "zorblet ba zorblet", "grön ba grön*"]
    assert_rows_equal(
        toxicity.drop_toxic(make_documents(texts), model).select("doc_id"), [(1,), (2,)]
    )


def test_finds_toxic_passages_at_any_position(model):
    filler = random_text(random.Random(1), 300)
    text = f"Éh, ZORBLAX ba quonk! {filler} «JÜZZ»,wixxel quonk"
    long_text = f"{random_text(random.Random(2), 300_000)} {' '.join(INSULTS * 2)}"
    short_row, long_row = collect_sorted_by_id(
        toxicity.score(make_documents([text, long_text]), model)
    )
    passages = [
        text[span["start"] : span["end"]] for span in short_row["toxic_passages"]
    ]
    assert passages == ["ZORBLAX ba quonk", "«JÜZZ»,wixxel quonk"]
    assert [span["end"] for span in long_row["toxic_passages"]] == [len(long_text)]
    assert min(short_row["toxicity"], long_row["toxicity"]) >= toxicity.THRESHOLD


def test_same_segment_is_less_significant_in_longer_text(model):
    assert model.surprise(5, 100) > model.surprise(5, 100_000) >= 0
    assert model.surprise(1e6, 100) > model.surprise(50, 100) > model.surprise(5, 100)


def test_drop_toxic_keeps_edge_case_texts_and_preserves_columns(model):
    clean = [(text, "mine", 1) for text in EDGE_CASE_TEXTS]
    df = make_df(
        [*clean, *[("quonk you zorblax", None, None)] * 2],
        "text string, toxicity string, row int",
    )
    assert_rows_equal(toxicity.drop_toxic(df, model), clean)
    assert_rows_equal(toxicity.drop_toxic(df.limit(0), model), [])


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, share):
    df = make_documents(["quonk", None])
    assert_rows_equal(
        toxicity.score(df, toxicity.fit(df, make_df(labels, LABELS))).select(
            "toxicity"
        ),
        [(share,)] * 2,
    )


def test_skips_filtering_when_all_training_labels_are_toxic(spark, caplog):
    df = make_documents(["quonk", "zorblax you", "wixxel", None, ""])
    model = toxicity.fit(df, make_df([(0, 1), (1, 1), (2, 1)], LABELS))
    assert (
        toxicity.drop_toxic(df, model).count() == 5
        and "nothing is dropped" in caplog.text
    )


def test_keeps_texts_without_toxic_passages_despite_high_prior(model):
    df = make_documents([None, "", "ba be", "quonk you zorblax"])
    assert_rows_equal(
        toxicity.drop_toxic(df, replace(model, intercept=3.0)).select("doc_id"),
        [(0,), (1,), (2,)],
    )


def test_lexicon_size_is_not_capped(spark):
    rng = random.Random(4)
    vocabularies = [[f"{i:x}{suffix}" for i in range(205_000)] for suffix in "yz"]
    texts = [
        " ".join(rng.sample(words, len(words)))
        for words in vocabularies
        for _ in range(8)
    ]
    model = toxicity.fit(
        make_documents(texts),
        make_df([(doc_id, doc_id // 8) for doc_id in range(16)], LABELS),
    )
    assert set(model.lexicon) == set(vocabularies[1])


def test_log_odds_match_reference(spark):
    rng = random.Random(5)
    word_weights = {
        "ab": (30, 30),
        "cd": (30, 30),
        "ef": (1, 12),
        "gh": (0, 4),
        "ij": (3, 5),
        "kl": (9, 1),
    }
    labels, texts, contexts = [doc_id % 3 == 0 for doc_id in range(900)], [], set()
    for is_toxic in labels:
        sampled = rng.choices(
            list(word_weights),
            [weights[is_toxic] for weights in word_weights.values()],
            k=4,
        )
        words = [word for term in sampled for word in (term, str(rng.randrange(9_999)))]
        texts.append(" ".join(words))
        padded = [None, *words, None]
        contexts |= {
            (is_toxic, word, padded[words.index(word)], padded[words.index(word) + 2])
            for word in words
        }

    counts = Counter(context[:2] for context in contexts)
    totals = Counter(context[0] for context in contexts)
    expected = {}
    for word in word_weights:
        odds, g_statistic = {}, 0.0
        for label, total in totals.items():
            count = counts[label, word]
            prior = total / totals.total()
            odds[label] = (count + prior) / (total - count + prior)
            g_statistic += count and 2 * count * math.log(
                count / (prior * (counts[True, word] + counts[False, word]))
            )
        if (
            log_odds_ratio := math.log(odds[True] / odds[False])
        ) >= 1.5 and g_statistic >= 10.83:
            expected[word] = log_odds_ratio * g_statistic / (g_statistic + 10.83)
    model = toxicity.fit(
        make_documents(texts), make_df(list(enumerate(map(int, labels))), LABELS)
    )
    assert model.lexicon == pytest.approx(expected) and set(expected) == {"ef", "gh"}


def test_scores_match_reference_and_overwrite_existing_columns(spark):
    rng = random.Random(6)
    lexicon = {"quonk": 2.5, "zorbl*": 0.75}
    model = toxicity.ToxicityModel(
        lexicon, log_rate=-4.0, decay=1.25, intercept=-3.0, slope=2.0
    )
    scaled_weights = {"quonk": 2_500, "zorblax": 750, "ba": -100}
    texts = [
        rng.choices(list(scaled_weights), [1, 2, 50], k=rng.randint(0, 90))
        for _ in range(150)
    ]

    def reference_score(words: list[str]) -> tuple[float, int]:
        scores = [
            total / 1_000
            for *_, total in reference_segments(
                [scaled_weights[word] for word in words]
            )
        ]
        p_values = [
            -math.expm1(-math.exp(-4.0) * len(words) * math.exp(-1.25 * score))
            for score in scores
        ]
        significant = [p_value for p_value in p_values if p_value <= 0.05]
        return 1 / (
            1 + math.exp(3.0) / (1 - sum(map(math.log, significant))) ** 2
        ), len(significant)

    df = make_df(
        [(" ".join(words), "old", 1) for words in texts],
        "text string, toxicity string, toxic_passages int",
    )
    result_df = toxicity.score(df, model).selectExpr(
        "text", "toxicity", "size(toxic_passages)"
    )
    assert_rows_equal(
        result_df, [(" ".join(words), *reference_score(words)) for words in texts]
    )


def test_segment_false_positive_rate_is_about_five_percent():
    rng, n_words = np.random.default_rng(0), 500
    scores_by_doc = [
        0.75 + rng.exponential(0.6, count) for count in rng.poisson(2.0, 5_000)
    ]
    scores = np.concatenate(scores_by_doc)
    model = toxicity.ToxicityModel(
        {},
        *toxicity._fit_gumbel(
            n_words * len(scores_by_doc), len(scores), 1_000 * scores.sum()
        ),
    )
    assert np.mean(
        [model.evidence(doc_scores, n_words) > 0 for doc_scores in scores_by_doc]
    ) == pytest.approx(0.05, abs=0.01)


def test_precision_and_recall_on_held_out_sample_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_dir("sf0.1"), "labels")
    }
    scored = collect_sorted_by_id(queries.toxicity_scores(spark, data_dir("sf0.1")))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scored
    )
    pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in scored
        if row["held_out"] and row["doc_id"] in labels
    ]
    tp, fp, fn = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fp) >= 0.95 and tp / (tp + fn) >= 0.9
