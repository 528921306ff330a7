"""Entity resolution: assign each person a stable id across the statistics, feed and sheet.

A *mention* is a distinct combination of name, position and team in one source. Statistics mentions carry a
player id, which is used as the person id. Other mentions are linked to them by these rules, in priority order:

``verdict``
    A majority of manual verdicts confirm the link for this spelling, position and team. A majority against
    excludes the player.
``team and position``, ``team``, ``position``
    The name key matches exactly, and exactly one player with that key has had the team, the position or both.
``name``
    The name key matches exactly one player, and the mention has no position that could conflict.

Fuzzy key matches use the same kinds of evidence but rank below all of the above. A fuzzy match is never accepted
if it conflicts with the mention's position.

Unlinked mentions, including ambiguous ones whose name is shared by several players, are clustered by name similarity
within each position into ``provisional`` persons. Their ids are stable across runs until evidence links them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelink.functions.text import (
    normalise_sheet_name,
    is_filled,
    name_key,
    strip,
    strip_to_null,
)
from valuelink.operators.graph import connected_components
from valuelink.operators.lookup import Lookup
from valuelink.operators.similarity_join import (
    ALL_TAGS,
    find_similar_keys,
    find_similar_keys_within,
)
from valuelink.schemas import BIGINT, STRING, columns
from valuelink.session import run_concurrently, store_and_count

REGISTRY_SCHEMA = columns(
    mention_id=STRING,
    source=STRING,
    player_name=STRING,
    position=STRING,
    team=STRING,
    occurrences=BIGINT,
    person_id=STRING,
    evidence=STRING,
    previous_person_id=STRING,
)

_MATCH_PRIORITY = ["verdict", "team and position", "team", "position", "name"]


def build_registry(
    weekly_stats: DataFrame,
    transactions: DataFrame,
    sheet: DataFrame,
    reviews: DataFrame,
    previous_registry: DataFrame,
    threshold: int,
) -> DataFrame:
    """Resolve every mention to a person id, given ``previous_registry``, which may be empty.

    ``previous_person_id`` holds the id a mention had before its latest reassignment, so downstream consumers that
    stored that id can trace a merge or a split.
    """
    team = F.coalesce(strip_to_null("old_team"), "new_team").alias("team")
    moves = _stored(transactions.select("player_name", "position", team, "new_team"))
    sheet_rows = sheet.withColumnRenamed("new_team", "team")
    stats_mentions, unresolved = run_concurrently(
        weekly_stats.sparkSession,
        lambda: _stored(_extract_statistics_mentions(weekly_stats)),
        lambda: _stored(
            _aggregate_mentions(moves, "feed").union(
                _aggregate_mentions(sheet_rows, "sheet")
            )
        ),
    )
    links = _stored(
        _link_mentions(unresolved, stats_mentions, moves, reviews, threshold)
    )
    provisional = _assign_provisional_person_ids(
        unresolved.join(links, "mention_id", "left_anti"), previous_registry, threshold
    )

    previous_ids = previous_registry.select(
        "mention_id", F.col("person_id").alias("was"), "previous_person_id"
    )
    has_changed = F.col("was") != F.col("person_id")
    return (
        stats_mentions.withColumn("evidence", F.lit("player id"))
        .unionByName(unresolved.join(links.union(provisional), "mention_id"))
        .join(previous_ids, "mention_id", "left")
        .withColumn(
            "previous_person_id",
            F.when(has_changed, F.col("was")).otherwise(F.col("previous_person_id")),
        )
        .select(*REGISTRY_SCHEMA.names)
    )


def _extract_statistics_mentions(weekly_stats: DataFrame) -> DataFrame:
    name = F.coalesce(
        *(
            column
            for column in ("player_display_name", "player_name")
            if column in weekly_stats.columns
        )
    )
    mention_cols = {
        "player_name": name,
        "team": F.col("recent_team"),
        "person_id": strip("player_id"),
    }
    return _aggregate_mentions(
        weekly_stats.filter(is_filled("player_id")).withColumns(mention_cols),
        "statistics",
        "person_id",
    )


def _aggregate_mentions(df: DataFrame, source: str, *extra_cols: str) -> DataFrame:
    return (
        df.filter(is_filled("player_name"))
        .groupBy(
            "player_name",
            *(strip_to_null(column).alias(column) for column in ("position", "team")),
            *extra_cols,
        )
        .agg(F.count("*").alias("occurrences"))
        .select("*", _mention_id(source, *extra_cols))
        .withColumns(
            {
                "source": F.lit(source),
                "name_key": _name_key_with_fallback("player_name"),
            }
        )
    )


def _link_mentions(
    unresolved: DataFrame,
    stats_mentions: DataFrame,
    moves: DataFrame,
    reviews: DataFrame,
    threshold: int,
) -> DataFrame:
    """Link feed mentions using the teams in the statistics, then link the rest with those moves' new teams added.

    Sheet mentions are deferred to the second pass because the sheet lists a player's destination team.
    """
    history = stats_mentions.select("name_key", "position", "team", "person_id")
    person_lookup, with_verdicts = run_concurrently(
        unresolved.sparkSession,
        lambda: _build_person_lookup(history),
        lambda: _stored(_apply_review_verdicts(unresolved, history, reviews)),
    )
    direct_matches = _stored(_with_strongest_match(with_verdicts, person_lookup))
    fuzzy_candidates = _stored(
        _find_fuzzy_candidates(direct_matches, history, threshold)
    )

    in_feed = F.col("source") == "feed"
    first_pass = _stored(
        _resolve_unambiguous_mentions(
            direct_matches.filter(in_feed),
            fuzzy_candidates.filter(in_feed),
            person_lookup,
        )
    )
    destinations = (
        moves.select(
            _mention_id("feed"),
            "player_name",
            "position",
            strip_to_null("new_team").alias("team"),
        )
        .dropna(subset=["team"])
        .distinct()
        .join(first_pass, "mention_id")
        .withColumn("position", strip_to_null("position"))
        .withColumn(
            "name_key",
            F.explode(
                F.array_distinct(
                    F.array("name_key", _name_key_with_fallback("player_name"))
                )
            ),
        )
        .select(*history.columns)
    )
    person_lookup, remaining = run_concurrently(
        unresolved.sparkSession,
        lambda: _build_person_lookup(history.union(destinations)),
        lambda: _stored(with_verdicts.join(first_pass, "mention_id", "left_anti")),
    )
    second_pass = _resolve_unambiguous_mentions(
        _with_strongest_match(remaining, person_lookup), fuzzy_candidates, person_lookup
    ).join(first_pass, "mention_id", "left_anti")
    return first_pass.union(second_pass).drop("name_key")


def _build_person_lookup(history: DataFrame) -> Lookup:
    """For each key, its least and greatest person per team and position. Namesakes are aggregated, never paired up."""
    return Lookup(
        history.groupBy("name_key", "team", "position")
        .agg(F.min("person_id").alias("least"), F.max("person_id").alias("greatest"))
        .groupBy("name_key")
        .agg(
            F.collect_list(F.struct("team", "position", "least", "greatest")).alias(
                "bearers"
            )
        )
    )


def _find_fuzzy_candidates(
    direct_matches: DataFrame, history: DataFrame, threshold: int
) -> DataFrame:
    """Return one row per mention and similar statistics key that could resolve it, with that key as ``name_key``.

    Mentions already matched by a verdict or an exact key are skipped: fuzzy matches rank lower, and extending the
    history never removes a match. A key also cannot resolve a mention unless it has had the mention's position or,
    if the mention has no position, its team.
    """
    unmatched = (
        direct_matches.filter(F.col("claim").isNull())
        .drop("claim")
        .dropna("all", subset=["position", "team"])
    )
    position_mask = F.when(
        F.col("position").isNotNull(), _position_bitmask()
    ).otherwise(ALL_TAGS)
    # A linked move adds its position to both its own key and its matched key.
    feed_positions = direct_matches.filter(F.col("source") == "feed").select(
        F.explode(F.array("name_key", "claim.name_key")), "position"
    )
    positions_by_key = (
        history.select("name_key", "position", F.lit(True).alias("has_played"))
        .union(feed_positions.withColumn("has_played", F.lit(False)))
        .groupBy("name_key")
        .agg(
            F.bit_or(_position_bitmask()).alias("positions"),
            F.bool_or("has_played").alias("has_played"),
        )
        .filter("has_played")
    )
    stats_keys = _filter_latin_keys(positions_by_key, F.col("positions"))
    pairs = find_similar_keys(
        _filter_latin_keys(unmatched, position_mask), stats_keys, threshold, tags="tags"
    ).filter("left_key != right_key")
    candidates = pairs.select("left_key", F.col("right_key").alias("name_key"), "ratio")
    return (
        unmatched.withColumnRenamed("name_key", "left_key")
        .join(candidates, "left_key")
        .drop("left_key")
    )


def _apply_review_verdicts(
    unresolved: DataFrame, history: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add each mention's manually confirmed match (``verdict``) and rejected person ids (``ruled_out``).

    Positive and negative verdicts are netted. A verdict only counts if it identifies exactly one person.
    """

    def build_review_key(side: str) -> Column:
        attributes = (
            strip_to_null(f"{side}_{column}").alias(column)
            for column in ("position", "team")
        )
        return F.struct(
            _name_key_with_fallback(f"{side}_name").alias("name_key"), *attributes
        ).alias(side)

    mention_key = F.struct("name_key", "position", "team")
    votes = F.col("votes")
    verdicts = (
        reviews.dropna(subset=["same_player"])
        .groupBy(build_review_key("feed"), build_review_key("stats"))
        .agg(F.sum(F.when(F.col("same_player"), 1).otherwise(-1)).alias("votes"))
        .join(
            history.groupBy(mention_key.alias("stats"))
            .agg(_unique_person_id())
            .dropna(),
            "stats",
        )
        .groupBy("feed", "person_id")
        .agg(F.sum("votes").alias("votes"), F.min("stats.name_key").alias("name_key"))
        .groupBy("feed")
        .agg(
            F.min(
                F.when(votes > 0, _claim("verdict", F.col("person_id"), votes))
            ).alias("verdict"),
            F.collect_list(F.when(votes < 0, F.col("person_id"))).alias("ruled_out"),
        )
    )
    mentions = unresolved.select("mention_id", "source", "name_key", "position", "team")
    return mentions.join(verdicts, mention_key == F.col("feed"), "left").drop("feed")


def _with_strongest_match(
    mentions: DataFrame, person_lookup: Lookup, is_fuzzy: bool = False
) -> DataFrame:
    """Add ``claim``, each row's best match from its verdict or a ``name_key`` lookup; null if there is none.

    A rule that matches several persons yields a match with a null person id, which still outranks all weaker matches.
    """

    def match_on(evidence: str, *match_cols: str) -> Column:
        candidates = F.col("bearers")
        for column in match_cols:
            candidates = filter_matching(candidates, column)
        min_id = F.array_min(candidates["least"])
        max_id = F.array_max(candidates["greatest"])
        person_id = F.when(min_id == max_id, min_id)
        is_valid = min_id.isNotNull() & ~F.array_contains(
            "ruled_out", person_id
        ).eqNullSafe(True)
        return F.when(
            is_valid,
            _claim(
                evidence,
                person_id,
                F.col("ratio") if is_fuzzy else F.lit(100),
                is_fuzzy,
            ),
        )

    def filter_matching(entries: Column, column: str) -> Column:
        return F.filter(entries, lambda entry: entry[column] == F.col(column))

    no_position = F.col("position").isNull()
    matches = [
        F.col("verdict"),
        match_on("team and position", "team", "position"),
        match_on("position", "position"),
    ]
    if is_fuzzy:
        matches += [F.when(no_position, match_on("team", "team"))]
    else:
        matches += [match_on("team", "team"), F.when(no_position, match_on("name"))]
    return (
        person_lookup.attach(mentions, "name_key")
        .withColumn("claim", F.least(*matches))
        .drop("bearers")
    )


def _claim(
    evidence: str, person_id: Column, score: Column, is_fuzzy: bool = False
) -> Column:
    """Build a struct linking a mention to ``person_id`` via the row's ``name_key``. Stronger matches sort first."""
    return F.struct(
        F.lit(is_fuzzy).alias("is_fuzzy"),
        F.lit(_MATCH_PRIORITY.index(evidence)).alias("evidence"),
        (-score.cast("double")).alias("weakness"),
        person_id.alias("person_id"),
        "name_key",
    )


def _resolve_unambiguous_mentions(
    direct_matches: DataFrame, fuzzy_candidates: DataFrame, person_lookup: Lookup
) -> DataFrame:
    """Return the person id of each mention whose best match, direct or fuzzy, identifies exactly one person."""
    direct, fuzzy = (
        df.select("mention_id", "claim")
        for df in (
            direct_matches,
            _with_strongest_match(fuzzy_candidates, person_lookup, True),
        )
    )
    evidence = F.get(F.lit(_MATCH_PRIORITY), F.col("claim.evidence")).alias("evidence")
    best_matches = (
        direct.union(fuzzy).groupBy("mention_id").agg(F.min("claim").alias("claim"))
    )
    return best_matches.select(
        "mention_id", "claim.person_id", "claim.name_key", evidence
    ).dropna()


def _assign_provisional_person_ids(
    unlinked: DataFrame, previous_registry: DataFrame, threshold: int
) -> DataFrame:
    """Cluster mentions into connected components of similar keys per position, reusing previous ids where possible."""

    def build_node_id(key_col: str) -> Column:
        return F.to_json(F.array(key_col, "position"))

    unlinked = _stored(
        unlinked.select(
            "mention_id",
            "name_key",
            "position",
            build_node_id("name_key").alias("node"),
        )
    )
    nodes = unlinked.select("name_key", "position").distinct()
    components = connected_components(
        find_similar_keys_within(
            _filter_latin_keys(unlinked, _position_bitmask()), threshold, tags="tags"
        )
        .join(nodes.withColumnRenamed("name_key", "left_key"), "left_key")
        .join(
            nodes.withColumnRenamed("name_key", "right_key"), ["right_key", "position"]
        )
        .select(build_node_id("left_key"), build_node_id("right_key"))
    )
    cluster_id = F.coalesce("component", "node").alias("group")
    clustered = _stored(
        unlinked.join(components, "node", "left").select("mention_id", cluster_id)
    )
    # When a cluster splits, only one part keeps its id; when clusters merge, only one of their ids is kept.
    inherited_ids = (
        clustered.join(
            previous_registry.filter(F.col("evidence") == "provisional"), "mention_id"
        )
        .groupBy("person_id")
        .agg(F.min("group").alias("group"))
        .groupBy("group")
        .agg(F.min("person_id").alias("person_id"))
    )
    person_id = F.coalesce("person_id", _generate_person_id(previous_registry)).alias(
        "person_id"
    )
    return clustered.join(inherited_ids, "group", "left").select(
        "mention_id", person_id, F.lit("provisional").alias("evidence")
    )


def _generate_person_id(previous_registry: DataFrame) -> Column:
    """Generate an id for a new cluster, salted with the previous registry's hash to avoid colliding with ids in use."""
    registry_hash = previous_registry.agg(
        F.bit_xor(F.xxhash64("mention_id", "person_id"))
    ).first()[0]
    return F.concat(F.lit("new-"), F.md5(F.concat("group", F.lit(str(registry_hash)))))


def _mention_id(source: str, *extra_cols: str) -> Column:
    key_parts = F.array(
        F.lit(source),
        "player_name",
        strip_to_null("position"),
        strip_to_null("team"),
        *extra_cols,
    )
    return F.md5(F.to_json(key_parts)).alias("mention_id")


def _name_key_with_fallback(name_col: str) -> Column:
    """Return the name key, falling back to the normalised name so that non-Latin names can still match exactly."""
    return F.coalesce(
        F.nullif(name_key(name_col), F.lit("")), normalise_sheet_name(name_col)
    )


def _filter_latin_keys(df: DataFrame, tags: Column) -> DataFrame:
    return df.select("name_key", tags.alias("tags")).filter(
        F.col("name_key").rlike("^[a-z0-9 ]+$")
    )


def _position_bitmask() -> Column:
    """Hash the row's position, including null, to one of 64 bits. Collisions only admit extra candidate pairs."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("position"), F.lit(64))
    )


def _stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table, which is much smaller than a checkpoint as teams, positions and names repeat."""
    return store_and_count(df)[0]


def _unique_person_id() -> Column:
    return F.when(F.min("person_id") == F.max("person_id"), F.min("person_id")).alias(
        "person_id"
    )
