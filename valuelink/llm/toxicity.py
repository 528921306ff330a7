"""Toxicity detection using maximal-scoring segments.

1. Each word is scored by its log-odds of occurring in toxic versus clean texts, under a Dirichlet prior (Monroe,
   Colaresi and Quinn, 2008). Words without a significant association are pooled by stem, which covers rare and unseen
   forms of a toxic word. All other words get a small negative score.
2. A linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999).
3. A clean text of n words has about ``K n exp(-λ S)`` segments that score S or more (Karlin and Altschul, 1990), so
   its maximum score follows a Gumbel distribution. This gives each segment a p-value adjusted for text length.
4. The surprisal of the significant segments is summed, and logistic calibration maps the sum to a probability.

Steps 3 and 4 are fitted on out-of-fold scores. Scoring requires no shuffle.
"""

import logging
import math
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from valuelink.llm.batches import (
    run_starts,
    run_slices,
    slice_by_bytes,
    sanitised_text,
    with_computed,
)
from valuelink.llm.words import WordBatch, hash_texts, splitmix64, split_words
from valuelink.schemas import quoted
from valuelink.session import (
    checkpoint,
    checkpoint_with_metrics,
    shuffle_partitions,
    store_and_count,
)

log = logging.getLogger(__name__)

# Caps the training sample size. The model stores every toxic-associated word in the sample.
MAX_EXAMPLES_PER_CLASS = 10_000
THRESHOLD = 0.7
SIGNIFICANCE = 0.05

# Minimum log-odds and likelihood-ratio statistic (here p = 0.001) for a word to count as toxic.
MIN_LOG_ODDS = 1.5
MIN_LIKELIHOOD_RATIO = 10.83
PRIOR_OCCURRENCES = 1.0
NEUTRAL_SCORE = -0.1
# Truncation works as a stemmer for any language that inflects by suffix (McNamee, Nicholas and Mayfield, 2009).
STEM_LETTERS = 5
# One text can contain several forms of a stem, which overstates the evidence, so stems use a higher threshold.
MIN_STEM_LIKELIHOOD_RATIO = 2 * MIN_LIKELIHOOD_RATIO

# Words never contain this character, so stems and words can share a lexicon without collisions.
_STEM_WILDCARD = "*"
_NUM_FOLDS = 5
# Scores are summed as integer thousandths, so a text's result does not depend on the other texts in its batch.
_SCORE_SCALE = 1000
_SEPARATORS = string.whitespace + string.punctuation
_TO_SPACES = bytes.maketrans(_SEPARATORS.encode(), b" " * len(_SEPARATORS))
_WORD_PATTERN = re.compile(f"[^{re.escape(_SEPARATORS)}]+")
# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "¡¿«»‹›“”„‘’‚–—…·•。、！？\xa0"


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic-word log-odds, the Gumbel parameters ``log K`` and ``λ``, and the logistic calibration coefficients.

    An entry such as ``idiot*`` matches words with that prefix that have no entry of their own.
    """

    lexicon: dict[str, float]
    log_rate: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log probability that a clean text of this length has a segment of at least ``score``."""
        log_expected = self.log_rate + math.log(n_words) - self.decay * score
        return (
            -log_expected
            if log_expected < -30
            else -math.log(-math.expm1(-math.exp(log_expected)))
        )

    def evidence(self, scores: Iterable[float], n_words: int) -> float:
        """Return ``log1p`` of the total surprisal of a text's significant segments."""
        surprisals = (self.surprise(score, n_words) for score in scores)
        return math.log1p(
            sum(
                surprisal
                for surprisal in surprisals
                if surprisal >= -math.log(SIGNIFICANCE)
            )
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES_PER_CLASS,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the full texts of up to ``max_examples`` ids per class (1 toxic, 0 clean), sampled by hash.

    Probabilities are calibrated to the class proportions across all labels. Other label values, null labels and
    null ids are ignored. An id or text with both labels is treated as toxic, and texts are deduplicated. If either
    class has no examples, the lexicon is empty and every text gets the smoothed proportion of toxic labels.
    """
    label_value = F.col(quoted(label)).try_cast("int")
    labelled, label_counts = checkpoint_with_metrics(
        labels.filter(label_value.isin(0, 1) & F.col(quoted(doc_id)).isNotNull())
        .groupBy(F.col(quoted(doc_id)).alias("id"))
        .agg(F.max(label_value == 1).alias("toxic")),
        toxic=F.count_if("toxic"),
        all=F.count("*"),
    )
    toxic, clean = (
        labelled.filter(cond).orderBy(F.xxhash64("id")).limit(max_examples)
        for cond in ("toxic", "not toxic")
    )
    examples = checkpoint(
        documents.select(
            F.col(quoted(doc_id)).alias("id"), sanitised_text(text).alias("text")
        )
        .join(F.broadcast(toxic.unionByName(clean)), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).cast("byte"))
    )
    *fold_lexicons, lexicon = _fit_lexicons(examples)
    scored, clean_totals = _score_out_of_fold(examples, fold_lexicons)
    model = ToxicityModel({}, *_fit_gumbel(**clean_totals))
    intercept, slope = _fit_logistic(
        *_collect_evidence(scored, model),
        (label_counts["toxic"] + 1) / (label_counts["all"] + 2),
    )
    return replace(model, lexicon=lexicon, intercept=intercept, slope=slope)


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability that each full text is toxic, and all its significant ``toxic_passages``.

    Each passage spans the zero-based code point range ``[start, end)``. Ties go to the shorter segment. Null or
    empty texts have no passages and get the lowest score. All rows are preserved, including duplicates, and empty
    input gives empty output. Existing columns with these names are overwritten.
    """
    lexicon = _Lexicon(model.lexicon)

    def find_passages(
        value: pa.Scalar, segments: list[tuple[int, int, float]], n_words: int
    ) -> list[tuple]:
        with_p_values = [
            (*segment, math.exp(-model.surprise(segment[2], n_words)))
            for segment in segments
        ]
        significant = [
            segment for segment in with_p_values if segment[3] <= SIGNIFICANCE
        ]
        words = list(_WORD_PATTERN.finditer(value.as_py())) if significant else []
        return [
            (words[first].start(), words[last].end(), *stats)
            for first, last, *stats in significant
        ]

    def score_batch(texts: pa.Array) -> list:
        segments, lengths = lexicon.segments(texts)
        scores = (
            [segment[2] for segment in text_segments] for text_segments in segments
        )
        evidence = np.fromiter(map(model.evidence, scores, lengths), float)
        return [
            _sigmoid(model.intercept + model.slope * evidence),
            list(map(find_passages, texts, segments, lengths)),
        ]

    schema = "toxicity double, toxic_passages array<struct<start: int, end: int, score: double, p_value: double>>"
    return with_computed(
        documents, score_batch, schema, sanitised_text(text), max_bytes=2**22
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Drop rows that have a toxic passage and a toxicity of at least ``threshold``, leaving other rows unchanged.

    Null and empty texts are always kept. A model fitted with a class missing cannot detect passages, so a warning
    is logged and all rows are kept, regardless of how many training labels were toxic.
    """
    if not model.slope:
        log.warning(
            "The toxicity model cannot tell toxic from clean texts, so nothing is dropped; label some of both"
        )
        return documents
    scored = score(
        documents.select(
            F.struct("*").alias("row"), sanitised_text(text).alias("text")
        ),
        model,
    )
    return scored.filter(
        (F.col("toxicity") < threshold) | (F.size("toxic_passages") == 0)
    ).select("row.*")


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Return the first index, last index and score of every maximal-scoring segment of a sequence, in linear time.

    ``positive_steps`` holds each positive score's index and the cumulative sum before and after it. Each stack entry
    links to the nearest preceding segment with a lower starting sum, so the merge search avoids rescanning the stack.
    """
    stack: list[tuple[int, int, int, int, int]] = []
    for index, low, high in positive_steps:
        first, link = index, len(stack) - 1
        while link >= 0:
            prev_first, _, prev_low, prev_high, prev_link = stack[link]
            if prev_low < low:
                if prev_high >= high:
                    break
                first, low = prev_first, prev_low
                del stack[link:]
            link = prev_link
        stack.append((first, index, low, high, link))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


class _Lexicon:
    """Word scores stored as arrays for vectorised lookup."""

    def __init__(self, log_odds: dict[str, float]) -> None:
        self._words = pa.array(list(log_odds), pa.string())
        self._scores = np.rint(
            np.array([*log_odds.values(), NEUTRAL_SCORE]) * _SCORE_SCALE
        ).astype(np.int64)

    def segments(
        self, texts: pa.Array
    ) -> tuple[list[list[tuple[int, int, float]]], list[int]]:
        """Return each text's maximal segments as (first word index, last word index, score), and its word count."""
        words = _tokenize(texts)
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.distinct, 0, STEM_LETTERS), _STEM_WILDCARD, ""
        )
        indices = pc.coalesce(
            *(
                pc.index_in(terms, value_set=self._words)
                for terms in (words.distinct, stems)
            )
        )
        scores = self._scores[indices.fill_null(len(self._words)).to_numpy()][
            words.codes
        ]
        positive_idx = np.flatnonzero(scores > 0)
        rows = words.rows[positive_idx]
        cumsum = np.cumsum(scores)[positive_idx]
        steps = np.column_stack(
            [
                positive_idx - np.searchsorted(words.rows, rows),
                cumsum - scores[positive_idx],
                cumsum,
            ]
        )
        segments: list[list] = [[] for _ in range(len(texts))]
        for run in run_slices(rows):
            text_segments = find_maximal_segments(steps[run].tolist())
            segments[rows[run.start]] = [
                (first, last, total / _SCORE_SCALE)
                for first, last, total in text_segments
            ]
        return segments, np.bincount(words.rows, minlength=len(texts)).tolist()


def _tokenize(texts: pa.Array) -> WordBatch:
    """Split texts into lowercased ``_WORD_PATTERN`` matches. Several codes may map to the same word."""
    normalised = [
        value.translate(_TO_SPACES)
        for value in texts.cast(pa.large_binary()).to_pylist()
    ]
    words = split_words(pa.array(normalised, pa.binary()).view(pa.string()))
    return words._replace(
        distinct=pc.utf8_trim(pc.utf8_lower(words.distinct), _UNICODE_PUNCTUATION)
    )


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each example's distinct words, each with a hash of the words adjacent to its first occurrence."""
    for examples in (
        batch[span] for batch in batches for span in slice_by_bytes(batch["text"])
    ):
        words = _tokenize(examples["text"])
        hashes = hash_texts(words.distinct)[words.codes]
        has_previous = np.diff(words.rows, prepend=-1) == 0
        context_hashes = splitmix64(np.roll(hashes, 1) * has_previous) + np.roll(
            hashes * has_previous, -1
        )
        word_row_keys = hashes + words.rows.astype(np.uint64)
        order = np.argsort(word_row_keys)
        first_idx = np.minimum.reduceat(order, run_starts(word_row_keys[order]))
        yield pa.record_batch(
            {
                "word": words.distinct.take(words.codes[first_idx]),
                "setting": context_hashes[first_idx].astype(np.int32),
                "toxic": examples["toxic"].take(words.rows[first_idx]),
                "fold": examples["fold"].take(words.rows[first_idx]),
            }
        )


def _fit_lexicons(examples: DataFrame) -> list[dict[str, float]]:
    """Fit one lexicon per fold with that fold held out, followed by one fitted on all examples.

    A word is counted once per text and once per context, so neither a long toxic text nor many near-duplicates of
    one can inflate the scores of neutral words. A stem only counts words that have no entry of their own, so a
    toxic word does not raise the score of harmless words with the same prefix.
    """
    occurrences = examples.mapInArrow(
        _extract_word_contexts, "word string, setting int, toxic boolean, fold byte"
    )
    # A word has at most one row per example, so both aggregations can share a single shuffle by word.
    by_word = occurrences.repartition(shuffle_partitions(examples.sparkSession), "word")
    deduplicated = by_word.groupBy("word", "setting", "toxic").agg(
        F.min("fold").alias("fold")
    )
    counts = {
        f"{label}{held_out}": F.count_if(
            (F.col("toxic") == (label == "toxic")) & (F.col("fold") != held_out)
        )
        for label in ("toxic", "clean")
        for held_out in range(_NUM_FOLDS + 1)
    }
    observation = Observation()
    word_counts, _ = store_and_count(
        deduplicated.groupBy("word")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .observe(
            observation,
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts),
        )
    )
    totals = observation.get
    count_cols = [
        (f"toxic{held_out}", f"clean{held_out}") for held_out in range(_NUM_FOLDS + 1)
    ]
    log_odds = [
        _toxic_log_odds(F.col(toxic), F.col(clean), totals[toxic], totals[clean])
        for toxic, clean in count_cols
    ]
    unscored_flags = {
        f"unsure{fold}": expr.isNull().cast("long")
        for fold, expr in enumerate(log_odds)
    }
    flag_by_col = {
        name: flag
        for flag, pair in zip(unscored_flags, count_cols, strict=True)
        for name in pair
    }
    stem_counts = (
        word_counts.filter(F.length("word") >= STEM_LETTERS)
        .withColumns(unscored_flags)
        .groupBy(
            F.concat(F.substring("word", 1, STEM_LETTERS), F.lit(_STEM_WILDCARD)).alias(
                "word"
            )
        )
        .agg(
            *(
                F.sum(F.col(name) * F.col(flag)).alias(name)
                for name, flag in flag_by_col.items()
            )
        )
    )
    # Checkpoint to stop Spark from pushing the large log-odds filter down into both sides of the union.
    candidates = checkpoint(
        word_counts.unionByName(stem_counts).filter(F.col(f"toxic{_NUM_FOLDS}") > 1)
    )
    score_cols = (expr.alias(f"leaning{fold}") for fold, expr in enumerate(log_odds))
    table = (
        candidates.select("word", *score_cols)
        .dropna(thresh=2)
        .toArrow()
        .sort_by("word")
    )
    entries = (
        table.select([0, index]).drop_null().to_pydict().values()
        for index in range(1, table.num_columns)
    )
    return [dict(zip(*fold_entries, strict=True)) for fold_entries in entries]


def _toxic_log_odds(
    toxic_count: Column, clean_count: Column, toxic_total: int, clean_total: int
) -> Column:
    """Return the log-odds ratio of the word or stem in column ``word`` if it is significantly toxic, otherwise null.

    The prior adds the same pseudocount to every word, split between the classes in proportion to their sizes, so a
    word without evidence is neutral. In a large vocabulary some words pass the test by chance, so the ratio is
    shrunk, by half for a word right at the significance threshold.
    """
    if not toxic_total or not clean_total:
        return F.lit(None).cast("double")
    log_odds, statistic = [], F.lit(0.0)
    for count, total in ((toxic_count, toxic_total), (clean_count, clean_total)):
        share = total / (toxic_total + clean_total)
        prior = PRIOR_OCCURRENCES * share
        log_odds.append(F.log((count + prior) / (total - count + prior)))
        statistic += F.when(
            count > 0, 2 * count * F.log(count / ((toxic_count + clean_count) * share))
        ).otherwise(0.0)
    threshold = F.when(
        F.col("word").endswith(_STEM_WILDCARD), MIN_STEM_LIKELIHOOD_RATIO
    ).otherwise(MIN_LIKELIHOOD_RATIO)
    ratio = log_odds[0] - log_odds[1]
    shrinkage_factor = 1 - threshold / (statistic + threshold)
    return F.when(
        (ratio >= MIN_LOG_ODDS) & (shrinkage_factor >= 0.5), ratio * shrinkage_factor
    )


def _score_out_of_fold(
    examples: DataFrame, fold_lexicons: list[dict[str, float]]
) -> tuple[DataFrame, dict]:
    """Return each example's ``toxic``, ``n_words`` and segment ``scores``, using the lexicon fitted without its fold.

    Also returns metrics for the clean examples: the ``words`` and ``segments`` counts and the ``total`` scaled score.
    """
    lexicons = list(map(_Lexicon, fold_lexicons))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in slice_by_bytes(batch["text"], 2**22)
        ):
            for fold, lexicon in enumerate(lexicons):
                held_out = chunk.filter(pc.equal(chunk["fold"], fold))
                segments, lengths = lexicon.segments(held_out["text"])
                scores = pa.array(
                    [[segment[2] for segment in row] for row in segments],
                    pa.list_(pa.float64()),
                )
                yield pa.record_batch(
                    {
                        "toxic": held_out["toxic"],
                        "n_words": pa.array(lengths, "int64"),
                        "scores": scores,
                    }
                )

    total = F.aggregate(
        "scores", F.lit(0.0), lambda acc, x: acc + F.rint(x * _SCORE_SCALE)
    )
    metrics = {"words": F.col("n_words"), "segments": F.size("scores"), "total": total}
    return checkpoint_with_metrics(
        examples.mapInArrow(
            score_batches, "toxic boolean, n_words long, scores array<double>"
        ),
        **{
            name: F.coalesce(F.sum(F.when(~F.col("toxic"), expr)), F.lit(0))
            for name, expr in metrics.items()
        },
    )


def _collect_evidence(
    scored: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each example's evidence and label. Only these columns reach the driver, regardless of text length."""

    def compute_evidence(scores: pa.Array, n_words: pa.Array) -> list[list[float]]:
        return [list(map(model.evidence, scores.to_pylist(), n_words.to_pylist()))]

    evidence_df = with_computed(
        scored, compute_evidence, "evidence double", F.col("scores"), F.col("n_words")
    )
    table = (
        evidence_df.select("evidence", "toxic")
        .toArrow()
        .sort_by([("toxic", "ascending"), ("evidence", "ascending")])
    )
    return table["evidence"].to_numpy(), table["toxic"].to_numpy()


def _fit_gumbel(words: int, segments: int, total: float) -> tuple[float, float]:
    """Estimate ``log K`` and ``λ`` by peaks over threshold, adding a pseudo-segment in case clean texts have none."""
    min_score = MIN_LOG_ODDS / 2
    decay = (segments + 1) / (total / _SCORE_SCALE - segments * min_score + 1)
    return math.log((segments + 1) / (words + 1)) + decay * min_score, decay


def _fit_logistic(
    evidence: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method, with Platt's smoothed targets and classes weighted by prior."""
    baseline = math.log(toxic_prior / (1 - toxic_prior)), 0.0
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    if (
        not n_toxic
        or not n_clean
        or evidence[is_toxic].mean() <= evidence[~is_toxic].mean()
    ):
        return baseline
    weights = np.where(is_toxic, toxic_prior / n_toxic, (1 - toxic_prior) / n_clean)
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([np.ones(len(evidence)), evidence])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T * (
            weights * probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        coefficients += (
            np.linalg.solve(hessian, features.T @ (weights * (targets - probabilities)))
            / 2
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
