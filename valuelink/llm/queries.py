"""Corpus queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding). The tokenizer directory defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.llm import (
    bpe,
    collocations,
    kneser_ney,
    licences,
    mixing,
    multi_index,
    periodic_runs,
    secret_scan,
    simhash,
    style_tree,
    syncmers,
    token_trees,
    toxicity,
)
from valuelink.llm.batches import stored, sanitised_text
from valuelink.llm.words import word_count
from valuelink.operators.ranking import number_rows
from valuelink.session import checkpoint

# Weights are assigned round-robin to sources sorted by name, nulls last.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
ENCODING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = style_tree.extract_main_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    metrics = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", *compute_mix_metrics(F.col("text"))
    )
    mix_plan = plan_source_mix(checkpoint(metrics), F.col("size"), F.col("quality"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by cosine similarity, excluding self-matches."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return multi_index.nearest(embeddings, queries, NUM_NEIGHBOURS)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and a unigram baseline, trained on a 6/7 split."""
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", _is_held_out(2, 7).alias("held_out")
    )
    model = kneser_ney.train(documents.filter(~F.col("held_out")))
    return kneser_ney.score(documents, model).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages."""
    scored = toxicity.score(
        read_table(spark, sf_dir, "documents"), fit_toxicity(spark, sf_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out(1, 3).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.to_json("toxic_passages").alias("passages"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id among its near duplicates."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), MAX_HAMMING_DISTANCE, SHINGLE_WORDS
    )
    return groups.withColumn("fingerprint", simhash.to_hex("fingerprint"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's declared licences, with match positions and restrictiveness category."""
    return licences.detect_licences(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.array_join("licences", " ").alias("licences"),
        "licence_category",
        "unmatched_sentences",
        F.to_json("licence_matches").alias("matches"),
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_documents(read_table(spark, sf_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def collapsed_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with the repeats collapsed."""
    return periodic_runs.find_runs(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "runs", "collapsed"
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top collocations per language, with phrase (a), left/right part (l, r) and total word (n) counts."""
    ranked = collocations.mine_collocations(read_table(spark, sf_dir, "documents"))
    return ranked.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "words": "n"}
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans and match count per fixed pattern. Spans cover the full match."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]
    return _with_secrets(
        read_table(spark, sf_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def redacted_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with credentials redacted."""
    scanned = _with_secrets(read_table(spark, sf_dir, "documents"))
    return scanned.select(
        "doc_id",
        secret_scan.redact_secrets(sanitised_text("text"), F.col("secrets")).alias(
            "text"
        ),
    )


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def fit_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out(1, 3))
    return toxicity.fit(read_table(spark, sf_dir, "documents"), labels)


def compute_mix_metrics(text: Column) -> tuple[Column, Column]:
    """Return the ``size`` (word count) and ``quality`` (higher for plain prose) columns for the training mix."""
    return word_count(text).alias("size"), mixing.score_prose_quality(text).alias(
        "quality"
    )


def plan_source_mix(documents: DataFrame, size: Column, quality: Column) -> DataFrame:
    """Plan the training mix using the size and quality from ``compute_mix_metrics``."""
    sources = number_rows(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weights = sources.select(
        "source", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    )
    return mixing.plan_mix(documents, weights, size, quality, MIX_VOLUME, MAX_EPOCHS)


def encode_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to token ``ids``, with a token count and digests for comparing runs."""
    encoded = bpe.encode(
        documents,
        get_tokenizer_path(ENCODING_VOCABULARY, tokenizer_dir),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def recount_after_edits(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count before and after its ``edits``, and the number of re-encoded characters.

    Documents are first materialised with their token trees, so edits apply as they would to an upstream job's output.
    """
    vocabulary_path = get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    counted = stored(
        token_trees.count_tokens(
            documents.select("doc_id", "text", "edits"), vocabulary_path
        )
    )
    return token_trees.apply_edits(counted, vocabulary_path, tree="token_tree").select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        F.col("n_tokens").alias("edited_n_tokens"),
        "reencoded_chars",
    )


def compare_fingerprints(pairs: DataFrame) -> DataFrame:
    """Compute each text's similarity to the next text and to an edited version of itself.

    Expects ``with_next_fingerprint`` rows. The edit joins this text's prefix ``head`` and the next's prefix ``tail``.
    """
    fp, next_fp, edited_fp = map(
        F.col, ("fingerprint", "next_fingerprint", "of_edited")
    )
    return pairs.withColumn(
        "of_edited",
        syncmers.splice_fingerprints(F.col("head"), fp, F.col("tail"), next_fp),
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.concat("head", "tail"), 256).alias("edited_sha256"),
        syncmers.format_fingerprint(fp).alias("fingerprint"),
        syncmers.format_fingerprint(edited_fp).alias("edited_fingerprint"),
        syncmers.jaccard_similarity(fp, edited_fp).alias("near_edited"),
        syncmers.jaccard_similarity(fp, next_fp).alias("near_next"),
        syncmers.count_aligned_anchors(fp, edited_fp).alias("anchors_in_place"),
    )


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count and longest run, with digests of all runs and the collapsed text."""
    runs = F.col("runs")
    longest_run = F.get(
        runs,
        F.array_position(runs["length"], F.array_max(runs["length"])).cast("int") - 1,
    )
    start, length, period = (
        longest_run[name].cast("long") for name in ("start", "length", "period")
    )
    lines = F.transform(
        runs,
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return periodic_runs.find_runs(documents).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _with_secrets(documents: DataFrame, whole_matches: bool = False) -> DataFrame:
    model = secret_scan.fit(secret_scan.generate_weak_labels(documents))
    return secret_scan.detect_secrets(documents, model, whole_matches=whole_matches)


def _is_held_out(fold: int, num_folds: int) -> Column:
    """Flag holdout documents by a CRC32 of their id, so other tools can reproduce the split. Null ids yield false."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
