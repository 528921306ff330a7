"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained on a full corpus.

Each text is tokenised into words, with A-Z lowercased, followed by an end token. No pruning is applied. Training runs
three shuffles, each on counts that are pre-aggregated on the map side:

1. Word counts, which are used to assign each word a compact integer ID.
2. Highest-order n-gram counts, partitioned by the penultimate word. An n-gram shares that word with its lower-order
   suffixes and its context, so one task can derive the counts for every order. Skewed words that are too frequent
   for one shard are salted with the last word.
3. Cross-shard aggregates: context totals and unigram continuation counts.

Each stage writes sorted hash arrays. ``score`` memory-maps them on every worker and needs no shuffle. For a model too
large for one machine, ``score_routed`` routes each lookup to the task that maps the relevant shard.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.llm.batches import (
    broadcast_per_worker,
    run_starts,
    slice_by_bytes,
    sanitised_text,
    with_computed,
)
from valuelink.llm.hash_arrays import (
    BLOCKS_SCHEMA,
    HashArrays,
    MappedArrays,
    ShardWriter,
    LookupView,
    sum_by_key,
    sum_parts_by_key,
    from_blocks,
    to_blocks,
)
from valuelink.llm.routing import DocumentBatches
from valuelink.llm.words import WordBatch, hash_texts, splitmix64, split_words
from valuelink.session import checkpoint, scratch_path
from valuelink.sources.folders import Folder

TOKENS_PER_SHARD = 1_000_000
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_METADATA_FILE = "model.json"
_COUNTING_BYTES = 6 * 2**20
_SCORING_BYTES = 2 * 2**20
_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_log10_probability double, log10_probability double"
# Approximate number of words sampled per shard to estimate the vocabulary size.
_SAMPLE_WORDS_PER_SHARD = 256
# Word IDs for start padding, out-of-vocabulary words and the first vocabulary entry.
_START, _UNKNOWN, _FIRST_WORD = 0, 1, 2
# Column layout of ``totals``. For each context: the total count of the n-grams that extend it, and how many of those
# have a count of 1, 2 and 3+. Unigrams also store their continuation count (the number of distinct preceding words).
_SUM = 0
_KINDS = slice(1, 4)
_CONTINUES = 4
_TOTALS_WIDTH = 5


@dataclass(frozen=True)
class KneserNeyModel:
    """Storage locations and global statistics of a trained model.

    ``spectrum[n - 1][k - 1]`` is the number of n-grams with count ``k``; the fifth bucket covers counts of 5 or more.
    """

    order: int
    tokens: int
    distinct_tokens: int
    vocabulary: HashArrays
    ngrams: HashArrays
    totals: HashArrays
    spread_words: tuple[int, ...]
    spectrum: tuple[tuple[int, ...], ...] = ()

    def discounts(self, n: int) -> np.ndarray:
        """Return the order-``n`` discounts for counts of 1, 2 and 3+."""
        count_of_counts = self.spectrum[n - 1]
        if all(count_of_counts[:4]):
            ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
            estimates = [
                k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array(estimates)
        return np.array(FALLBACK_DISCOUNTS)

    def shard_of(self, penultimate_ids: np.ndarray, last_ids: np.ndarray) -> np.ndarray:
        """Return the shard ID of each n-gram from the IDs of its last two words."""
        salt = np.where(np.isin(penultimate_ids, self.spread_words), last_ids, 0)
        return splitmix64(splitmix64(penultimate_ids) + salt) % self.ngrams.shards


def train(
    documents: DataFrame,
    text: str = "text",
    order: int = 3,
    folder: str | None = None,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> KneserNeyModel:
    """Train a model with n-grams up to ``order`` on the full text of every document.

    A null or empty text contributes one end token, and duplicate rows are counted each time. Empty input produces a
    model that assigns probability 1 to every token. ``folder`` must not exist yet and must be accessible to all
    executors, as a mounted path or any URI that PyArrow supports; it defaults to a path in the shared folder. Later
    jobs can ``load`` the model from it.
    """
    if order < 2:
        raise ValueError("a Kneser-Ney model needs an order of at least 2")
    spark = documents.sparkSession
    folder = folder or scratch_path(spark, "kneser-ney")
    if Folder(spark, folder).exists():
        raise FileExistsError(f"{folder} exists already")
    texts_df = documents.select(sanitised_text(text).alias("text"))

    vocabulary, num_tokens, vocab_size, skewed_ids = _count_words(
        texts_df, f"{folder}/vocabulary", tokens_per_shard
    )
    num_shards = max(1, math.ceil(num_tokens / tokens_per_shard))
    ngrams = HashArrays(f"{folder}/ngrams", num_shards, width=1, remainder_bits=32)
    totals = HashArrays(
        f"{folder}/totals", math.ceil(num_shards / 2), _TOTALS_WIDTH, remainder_bits=32
    )
    model = KneserNeyModel(
        order, num_tokens, vocab_size, vocabulary, ngrams, totals, (_START, *skewed_ids)
    )
    model = _count_ngrams(texts_df, model)
    Folder(spark, folder).make_note(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def load(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load a model from a folder written by ``train``, or from a copy of that folder.

    An incomplete training run leaves no loadable model. A missing data file only causes an error once scoring needs it.
    """
    if not Folder(spark, folder).contains(_METADATA_FILE):
        raise FileNotFoundError(f"{folder} holds no finished language model")
    metadata = json.loads(spark.read.text(f"{folder}/{_METADATA_FILE}").first().value)
    for name in ("vocabulary", "ngrams", "totals"):
        table = HashArrays(**metadata[name])
        metadata[name] = replace(
            table, folder=f"{folder}/{name}", empty_shards=tuple(table.empty_shards)
        )
    model = KneserNeyModel(**metadata)
    return replace(
        model,
        spread_words=tuple(model.spread_words),
        spectrum=tuple(map(tuple, model.spectrum)),
    )


def score(documents: DataFrame, model: KneserNeyModel, text: str = "text") -> DataFrame:
    """Add language model scores for the full text of each document.

    Adds ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``log10_probability``, ``perplexity`` and
    ``unigram_log10_probability``, a baseline with add-one smoothing. Out-of-vocabulary words share one extra
    vocabulary entry. A null or empty text is scored on its end token alone. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing columns with these names are overwritten.
    """
    tables = (model.vocabulary, model.ngrams, model.totals)
    get_scorer = broadcast_per_worker(
        documents.sparkSession,
        lambda _: _Scorer(model, *map(MappedArrays, tables)),
        None,
    )
    scored_df = with_computed(
        documents,
        lambda texts: get_scorer()(texts),
        _SCORES_SCHEMA,
        sanitised_text(text),
        max_bytes=_SCORING_BYTES,
    )
    return _with_perplexity(scored_df)


def score_routed(
    documents: DataFrame,
    model: KneserNeyModel,
    text: str = "text",
    parcel_bytes: int = _SCORING_BYTES,
) -> DataFrame:
    """Compute the same result as ``score``, memory-mapping each model shard in one task instead of on every worker.

    Each task maps 1 / ``spark.sql.shuffle.partitions`` of the model, so this scales to any model size. The trade-off
    is that it shuffles the texts, the distinct n-grams in each batch of ``parcel_bytes``, and their counts.
    """

    def look_up_word_ids(texts: pa.Array, vocabulary: LookupView) -> None:
        _look_up_words(model, vocabulary, split_words(texts))

    def score_texts(texts: pa.Array, **views: LookupView) -> list[np.ndarray]:
        return _Scorer(model, **views)(texts)

    batches = DocumentBatches(documents, text, parcel_bytes)
    batches.ask(look_up_word_ids, vocabulary=model.vocabulary)
    batches.ask(score_texts, ngrams=model.ngrams, totals=model.totals)
    return _with_perplexity(batches.with_computed(score_texts, _SCORES_SCHEMA))


def _with_perplexity(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("log10_probability") / F.col("n_tokens"))
    )


def _count_words(
    texts: DataFrame, folder: str, shard_size: int
) -> tuple[HashArrays, int, int, list[int]]:
    """Count words and write the vocabulary in shards of up to about ``shard_size`` words, at least one per core.

    Returns the vocabulary, the total and distinct token counts, and the IDs of words frequent enough to cause skew.
    """
    sample_modulus = max(1, shard_size // _SAMPLE_WORDS_PER_SHARD)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partials = (
                _word_counts(batch["text"][chunk])
                for chunk in slice_by_bytes(batch["text"], _COUNTING_BYTES)
            )
            word_counts = sum_parts_by_key(partials, itemgetter(0), counts=1)
            sampled_hashes = pa.array(
                [word_counts[0, word_counts[0] % sample_modulus == 0].view(np.int64)]
            )
            yield to_blocks(np.zeros_like(word_counts[0]), word_counts).append_column(
                "census", sampled_hashes
            )

    counts_df = checkpoint(
        texts.mapInArrow(pre_aggregate, f"{BLOCKS_SCHEMA}, census array<long>")
    )
    sample_size = (
        counts_df.select(F.explode("census").alias("word"))
        .agg(F.approx_count_distinct("word"))
        .first()[0]
    )
    num_shards = max(
        math.ceil(sample_size * sample_modulus / shard_size),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    vocabulary = HashArrays(folder, num_shards, width=1)
    writer = ShardWriter(texts.sparkSession, vocabulary)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_blocks(word_counts[0] % num_shards, word_counts)
            for word_counts in from_blocks(batches, 2)
        )

    def write_shard(
        key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_id = key[0].as_py()
        keys, counts = sum_parts_by_key(from_blocks(blocks, 2), itemgetter(0), counts=1)
        writer.write(shard_id, keys, counts[None])
        skewed_ids = _word_ids(
            vocabulary, shard_id, np.flatnonzero(counts >= shard_size // 4)
        )
        yield pa.record_batch(
            {
                "tokens": [int(counts.sum())],
                "distinct": [len(keys)],
                "frequent": [skewed_ids],
            }
        )

    blocks_by_shard = (
        counts_df.select("block")
        .mapInArrow(assign_shards, BLOCKS_SCHEMA)
        .groupBy("shard")
    )
    shard_stats_df = blocks_by_shard.applyInArrow(
        write_shard, "tokens long, distinct long, frequent array<long>"
    )
    # Safe to collect: there are at most four skewed words per n-gram shard.
    num_tokens, vocab_size, skewed_ids = shard_stats_df.agg(
        F.sum("tokens"),
        F.sum("distinct"),
        F.sort_array(F.flatten(F.collect_list("frequent"))),
    ).first()
    return writer.finished(), num_tokens or 0, vocab_size or 0, skewed_ids


def _count_ngrams(texts: DataFrame, model: KneserNeyModel) -> KneserNeyModel:
    """Write the n-gram counts and context totals, and return the model with its frequency spectrum.

    The spectrum is aggregated in the same shuffle as the totals, under reserved hash seeds.
    """
    ngram_writer, totals_writer = (
        ShardWriter(texts.sparkSession, table) for table in (model.ngrams, model.totals)
    )
    spectrum_seeds = ~np.arange(model.order, dtype=np.uint64)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = MappedArrays(model.vocabulary)
        for chunk in _iter_text_chunks(batches):
            ngram_counts = _longest_ngrams(model, vocabulary, chunk)
            yield to_blocks(
                model.shard_of(ngram_counts[-3], ngram_counts[-2]), ngram_counts
            )

    def write_ngrams(
        key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngram_counts = sum_parts_by_key(
            from_blocks(blocks, model.order + 1),
            lambda cols: _keys(cols[:-1]),
            counts=1,
        )
        keys, counts = [], []
        for n in range(model.order, 1, -1):
            keys.append(_keys(ngram_counts[:-1]))
            counts.append(ngram_counts[-1].copy())
            spectrum = np.append(
                spectrum_seeds[n - 1], _count_of_counts(ngram_counts[-1])
            )
            totals = np.column_stack([_context_totals(model, ngram_counts), spectrum])
            yield to_blocks(splitmix64(totals[0]) % model.totals.shards, totals)
            # Lower orders use continuation counts: the number of distinct words that precede the n-gram.
            ngram_counts[-1] = 1
            ngram_counts = sum_by_key(
                _hash_seeds(ngram_counts[1:-1]), ngram_counts[1:], counts=1
            )
        ngram_writer.write(
            key[0].as_py(), np.concatenate(keys), np.concatenate(counts)[None]
        )
        totals = np.zeros((1 + _TOTALS_WIDTH, ngram_counts.shape[1]), np.uint64)
        totals[0], totals[1 + _CONTINUES] = ngram_counts
        yield to_blocks(splitmix64(totals[0]) % model.totals.shards, totals)

    def write_totals(
        key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = sum_parts_by_key(
            from_blocks(blocks, 1 + _TOTALS_WIDTH), itemgetter(0), _TOTALS_WIDTH
        )
        seeds, counts = totals[0], totals[1:]
        totals_writer.write(key[0].as_py(), splitmix64(seeds), counts)
        spectra = [counts[:, seeds == seed].sum(axis=1) for seed in spectrum_seeds[1:]]
        unigram_spectrum = _count_of_counts(
            counts[_CONTINUES, ~np.isin(seeds, spectrum_seeds)]
        )
        flat_spectrum = np.concatenate([unigram_spectrum, *spectra]).astype(np.int64)
        yield pa.record_batch(
            {"place": np.arange(len(flat_spectrum)), "ngrams": flat_spectrum}
        )

    totals_df = (
        texts.mapInArrow(pre_aggregate, BLOCKS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(write_ngrams, BLOCKS_SCHEMA)
    )
    spectra_df = totals_df.groupBy("shard").applyInArrow(
        write_totals, "place long, ngrams long"
    )
    spectrum = np.zeros((model.order, _TOTALS_WIDTH), np.int64)
    for index, num_ngrams in spectra_df.groupBy("place").sum("ngrams").collect():
        spectrum.flat[index] = num_ngrams
    tables = {"ngrams": ngram_writer.finished(), "totals": totals_writer.finished()}
    return replace(model, **tables, spectrum=tuple(map(tuple, spectrum.tolist())))


def _longest_ngrams(
    model: KneserNeyModel, vocabulary: MappedArrays, texts: pa.Array
) -> np.ndarray:
    """Return the word IDs and counts of the highest-order n-grams in ``texts``, clustered by suffix."""
    words = split_words(texts)
    word_ids, _ = _look_up_words(model, vocabulary, words)
    token_ids = word_ids[_padded_codes(words, len(texts), model.order)]
    ends = np.flatnonzero(token_ids != _START)
    ngrams = np.vstack(
        [token_ids[ends - lag] for lag in range(model.order - 1, -1, -1)]
    )
    # This sort order improves block compression. Any duplicates it leaves non-adjacent are merged later in their shard.
    sort_keys = (
        splitmix64(ngrams[-2]) << 40
        | (ngrams[-1] & 2**24 - 1) << 16
        | _keys(ngrams) >> 48
    )
    ngrams = ngrams.take(np.argsort(sort_keys), axis=1)
    starts = run_starts(_keys(ngrams))
    return np.vstack(
        [
            ngrams.take(starts, axis=1),
            np.diff(starts, append=len(ends)).astype(np.uint64),
        ]
    )


def _context_totals(model: KneserNeyModel, ngram_counts: np.ndarray) -> np.ndarray:
    """Return the hash seed and this shard's partial totals for each context of a single n-gram order.

    Most contexts are singletons, extended by just one n-gram with count 1. These are omitted unless the context may
    also occur in other shards. The scorer treats a context that is in ``ngrams`` but not ``totals`` as a singleton.
    """
    counts, is_salted = ngram_counts[-1], np.isin(ngram_counts[-3], model.spread_words)
    seeds = _hash_seeds(ngram_counts[:-2])
    sort_indices = np.argsort(seeds)
    seeds, counts = seeds[sort_indices], counts[sort_indices]
    starts = run_starts(seeds)
    sums = np.add.reduceat(counts, starts)
    keep_mask = (sums > 1) | is_salted[sort_indices[starts]]
    buckets = (
        np.add.reduceat(mask, starts, dtype=np.uint64)[keep_mask]
        for mask in (counts == 1, counts == 2, counts > 2)
    )
    return np.vstack(
        [
            seeds[starts[keep_mask]],
            sums[keep_mask],
            *buckets,
            np.zeros(keep_mask.sum(), np.uint64),
        ]
    )


class _Scorer:
    """Worker-side scorer that interpolates one order at a time, vectorised over all tokens in a batch."""

    def __init__(
        self,
        model: KneserNeyModel,
        vocabulary: LookupView,
        ngrams: LookupView,
        totals: LookupView,
    ) -> None:
        self._model = model
        self._vocabulary = vocabulary
        self._ngrams = ngrams
        self._totals = totals

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        model, words = self._model, split_words(texts)
        lengths = np.bincount(words.rows, minlength=len(texts)) + 1
        if not model.tokens:
            return [
                lengths,
                np.zeros_like(lengths),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            ]
        word_ids, word_counts = _look_up_words(model, self._vocabulary, words)
        codes = _padded_codes(words, len(texts), model.order)
        is_token = word_ids[codes] != _START
        unigram_log_probs = np.log10(
            (word_counts + 1) / (model.tokens + model.distinct_tokens + 1)
        )
        token_metrics = (
            (word_counts > 0).astype(np.int64)[codes[is_token]],
            unigram_log_probs[codes[is_token]],
            np.log10(self._probabilities(word_ids, codes)[is_token]),
        )
        return [
            lengths,
            *(
                np.add.reduceat(metric, np.cumsum(lengths) - lengths)
                for metric in token_metrics
            ),
        ]

    def _probabilities(self, word_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        model, token_ids = self._model, word_ids[codes]
        word_keys = _keys(word_ids[None])
        _, totals = self._totals.find(word_keys)
        n1, n2, *n3_plus = model.spectrum[0]
        uniform_mass = (
            model.discounts(1) @ [n1, n2, sum(n3_plus)] / (model.distinct_tokens + 1)
        )
        probabilities = (
            (self._discounted(totals[:, _CONTINUES], 1) + uniform_mass)
            / sum(model.spectrum[1])
        )[codes]

        keys = word_keys[codes]
        shard_ids = model.shard_of(np.roll(token_ids, 1), token_ids)
        contexts = np.flatnonzero(token_ids[:-1] != _UNKNOWN)
        sums, backoff_mass = (
            weights[codes[contexts]] for weights in self._context_weights(totals, 2)
        )
        for n in range(2, model.order + 1):
            keys = splitmix64(keys + np.roll(token_ids, n - 1))
            ends = contexts + 1
            counts = self._ngrams.find(keys[ends], shard_ids[ends])[1][:, 0]
            probabilities[ends] = (
                self._discounted(counts, n) + backoff_mass * probabilities[ends]
            ) / sums
            if n < model.order:
                contexts = ends[
                    ((counts > 0) | (token_ids[ends] == _START))
                    & (ends + 1 < len(token_ids))
                ]
                sums, backoff_mass = self._context_weights(
                    self._totals.find(keys[contexts])[1], n + 1
                )
        return probabilities

    def _discounted(self, counts: np.ndarray, n: int) -> np.ndarray:
        return counts - np.append(0, self._model.discounts(n))[np.minimum(counts, 3)]

    def _context_weights(
        self, totals: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each observed context's total count and the discounted mass reserved for lower orders."""
        discounts = self._model.discounts(n)
        sums = totals[:, _SUM]
        backoff_mass = sum(
            bucket * discount
            for bucket, discount in zip(totals[:, _KINDS].T, discounts, strict=True)
        )
        return np.maximum(sums, 1), np.where(sums > 0, backoff_mass, discounts[0])


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], _COUNTING_BYTES)
    )


def _word_counts(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    return np.vstack(
        [
            _token_hashes(words),
            np.append(np.bincount(words.codes), len(texts)).astype(np.uint64),
        ]
    )


def _token_hashes(words: WordBatch) -> np.ndarray:
    """Hash the distinct words, followed by the end token (the empty string, which can never be a real word)."""
    return np.append(hash_texts(words.distinct), hash_texts(pa.array([""])))


def _word_ids(
    vocabulary: HashArrays, shard_ids: np.ndarray | int, indices: np.ndarray
) -> np.ndarray:
    return np.where(
        indices < 0, _UNKNOWN, _FIRST_WORD + indices * vocabulary.shards + shard_ids
    )


def _look_up_words(
    model: KneserNeyModel, vocabulary: LookupView, words: WordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and training counts of the distinct words, followed by the end token and the padding token."""
    keys = _token_hashes(words)
    indices, counts = vocabulary.find(keys)
    word_ids = _word_ids(
        model.vocabulary, (keys % model.vocabulary.shards).astype(np.int64), indices
    )
    return np.append(word_ids, _START).astype(np.uint64), np.append(counts[:, 0], 0)


def _padded_codes(words: WordBatch, texts: int, order: int) -> np.ndarray:
    """Encode the texts as one sequence of indices into the arrays returned by ``_look_up_words``.

    Each text is laid out as start padding, its words and the end token.
    """
    end_code = len(words.distinct)
    codes = np.full(len(words.codes) + texts * order, end_code + 1, np.int32)
    codes[np.arange(len(words.codes)) + (words.rows + 1) * order - 1] = words.codes
    codes[np.cumsum(np.bincount(words.rows, minlength=texts) + order) - 1] = end_code
    return codes


def _keys(ngrams: np.ndarray) -> np.ndarray:
    """Hash n-grams from the last word backwards. ``ngrams`` has one row per word position."""
    return splitmix64(_hash_seeds(ngrams))


def _hash_seeds(ngrams: np.ndarray) -> np.ndarray:
    """Return the n-gram hashes before the final mixing step.

    A unigram's seed is just its word ID, which greatly reduces shuffle size.
    """
    seeds = ngrams[-1]
    for word_ids in ngrams[-2::-1]:
        seeds = splitmix64(seeds) + word_ids
    return seeds


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    capped = np.minimum(counts, _TOTALS_WIDTH).astype(np.int64)
    return np.bincount(capped, minlength=_TOTALS_WIDTH + 1)[1:].astype(np.uint64)
