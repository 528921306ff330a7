"""Convert raw documents to training tokens: toxicity filtering, near-deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.llm import mixing, queries, simhash, toxicity
from valuelink.session import store_and_count


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage anywhere in the text, using a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and empty input yields empty output.
    If a class is missing from the labels, no rows are dropped and a warning is emitted.
    """
    return toxicity.drop_toxic(docs, queries.fit_toxicity(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by full-text SimHash, keeping the row with the smallest ID in each group (nulls last).

    Null and empty texts form one group, duplicate rows collapse to one, and empty input yields empty output.
    """
    return simhash.drop_near_duplicates(
        docs, queries.MAX_HAMMING_DISTANCE, queries.SHINGLE_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, emitting each zero, one or two times without truncation.

    Null is treated as its own source, null and empty texts have size 0, duplicate rows are counted separately, and
    empty input yields empty output. The plan materializes only sizes and keys; texts are not copied.
    """
    packed_df = docs.select("doc_id", "source", F.struct("*").alias("document"))
    plan_df = queries.plan_source_mix(
        packed_df, *queries.compute_mix_metrics(F.col("document.text"))
    )
    return mixing.expand_mix_plan(plan_df).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's full text and return the token IDs with digests of the IDs and the decoded text.

    Null and empty texts produce no tokens, duplicate rows are preserved, and empty input yields empty output.
    """
    return queries.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = store_and_count(stage(spark, docs, sf_dir))
    return docs
