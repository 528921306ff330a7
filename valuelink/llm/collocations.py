"""Collocation mining: find phrases that occur far more often than the frequencies of their parts would predict."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.llm.de_bruijn import PhraseGraph, build_graph
from valuelink.operators.lookup import Lookup
from valuelink.operators.ranking import first_per_key, number_rows
from valuelink.session import checkpoint

MAX_WORDS = 5
MIN_COUNT = 100
MAX_PHRASES_PER_LANGUAGE = 2_000


def mine_collocations(
    documents: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    per_language: int = MAX_PHRASES_PER_LANGUAGE,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return each language's top ``per_language`` phrases of 2 to ``max_words`` words with ``count >= min_count``.

    The output has the ``score_phrases`` columns plus a 1-based ``rank``, ordered by score and count descending, then
    by phrase in byte order. Full texts are processed as in ``build_graph``: null texts are skipped, duplicate rows all
    count and a null language becomes ``und``. Empty input gives empty output, and other columns are ignored.
    """
    scored = checkpoint(
        score_phrases(build_graph(documents, max_words, min_count, text, lang))
    )
    ranked = number_rows(
        scored, [F.desc("score"), F.desc("count"), "phrase"], ["lang"], "rank"
    )
    return ranked.filter(F.col("rank") <= per_language).select(
        "lang", "rank", *scored.columns[1:]
    )


def score_phrases(graph: PhraseGraph, contained_percent: int = 100) -> DataFrame:
    """Score each frequent multi-word phrase by its minimum association score over all split points.

    A split's ``score`` is ``floor(1000 * count * words / (left_count * right_count))``, where ``words`` is the total
    word count for its ``lang``. Ties go to the first split. A ``phrase`` is dropped if a longer frequent phrase
    contains it and has at least ``contained_percent`` percent of its count, as is true of a path's inner nodes.
    """
    if not 0 <= contained_percent <= 100:
        raise ValueError(
            f"contained_percent must be from 0 to 100, not {contained_percent}"
        )
    length = F.size("words")
    candidates = graph.nodes.union(graph.edges())
    phrases = candidates.union(graph.inner_nodes())
    # Extending a phrase never increases its count, so checking one-word extensions is sufficient.
    subphrase = F.explode(
        F.array(F.slice("words", 1, length - 1), F.slice("words", 2, length - 1))
    )
    contained_phrases = phrases.filter(length > 2).withColumn("words", subphrase)
    max_extension_counts = contained_phrases.groupBy("lang", "words").agg(
        F.max("count").alias("longer")
    )
    is_not_subsumed = F.col("longer").isNull() | (
        100 * F.col("longer") < contained_percent * F.col("count")
    )
    splits = (
        candidates.filter(length >= 2)
        .join(max_extension_counts, ["lang", "words"], "left")
        .filter(is_not_subsumed)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
    )

    counts = Lookup(phrases.toDF("lang", "part", "part_count"))
    parts = {
        "left_count": F.slice("words", 1, "cut"),
        "right_count": F.slice("words", F.col("cut") + 1, length),
    }
    for name, part in parts.items():
        splits = counts.attach(
            splits.withColumn("part", part), ["lang", "part"]
        ).withColumnRenamed("part_count", name)
    word_totals = Lookup(
        graph.nodes.filter(length == 0).select("lang", F.col("count").alias("words"))
    )
    splits = splits.select(
        "lang", F.array_join("words", " ").alias("phrase"), "count", *parts, "cut"
    )
    scored = word_totals.attach(splits, "lang").withColumn("score", association_score())
    return first_per_key(scored, ["lang", "phrase"], ["score", "cut"]).drop("cut")


def association_score() -> Column:
    """Return a split's association score, using 38-digit decimals because the products can overflow 64 bits."""
    count, total_words, left_count, right_count = (
        F.col(name).cast("decimal(19, 0)")
        for name in ("count", "words", "left_count", "right_count")
    )
    return F.call_function("div", 1000 * count * total_words, left_count * right_count)
