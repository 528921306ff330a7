"""DuckDB SQL equivalents of the ``names`` queries."""

from valuelink.queries.feed_sql import (
    MONTHLY_CONTRACTS,
    MONTHLY_SIGNINGS,
    ORDERED_CONTRACTS,
    TRANSACTIONS,
)
from valuelink.queries.sql_fragments import (
    similar_key_pairs,
    name_key,
    nan_to_null,
    scored,
    sort_words,
    strip,
)
from valuelink.queries.statistics_sql import PLAYER_STATS, SEASON_TOTALS, STATS_ORDER

NAME_KEYS = f"""
    SELECT raw_name, {name_key("raw_name")} AS name_key
    FROM (SELECT player_display_name AS raw_name FROM weekly_stats UNION SELECT player_name FROM financials)
    WHERE raw_name IS NOT NULL
"""

NAME_LOOKUP = f"""
    SELECT {name_key("player_display_name")} AS name_key,
        last(player_display_name ORDER BY player_id, player_name, player_display_name) AS stats_name,
        count(DISTINCT player_display_name) AS spellings
    FROM ({SEASON_TOTALS}) GROUP BY name_key
"""

DUPLICATE_NAMES = f"""
    SELECT player_display_name AS player_name, count(*) AS stats_rows,
        count(DISTINCT player_id) AS id_count, count(DISTINCT recent_team) AS team_count
    FROM ({SEASON_TOTALS}) GROUP BY player_display_name HAVING count(*) > 1
"""

ONE_ROW_PER_NAME = f"""
    WITH stats AS ({PLAYER_STATS})
    SELECT * FROM (
        SELECT DISTINCT ON (player_name) player_name, player_id, player_name_abbr, position, recent_team
        FROM stats ORDER BY {STATS_ORDER}
    )
    JOIN (
        SELECT player_name, avg(COLUMNS(* EXCLUDE ({STATS_ORDER}))) FROM stats GROUP BY player_name
    ) USING (player_name)
"""

_SIGNED_NAMES = f"""
    SELECT player_name, {name_key("player_name")} AS name_key, count(*) AS signing_count
    FROM ({MONTHLY_SIGNINGS}) GROUP BY player_name
"""


def _best_matches(names_table: str, threshold: int) -> str:
    return f"""
        SELECT DISTINCT ON (left_key) left_key, stats_name, score
        FROM ({similar_key_pairs(names_table, "lookup", threshold)}) JOIN lookup ON lookup.name_key = right_key
        ORDER BY ratio DESC, right_key
    """


RESOLVED_NAMES = f"""
    WITH lookup AS MATERIALIZED ({NAME_LOOKUP}), signed AS MATERIALIZED ({_SIGNED_NAMES}),
    inexact AS (FROM signed ANTI JOIN lookup USING (name_key))
    SELECT player_name, coalesce(lookup.stats_name, best.stats_name) AS matched_name,
        if(lookup.stats_name IS NOT NULL, 100, score) AS match_score,
        CASE WHEN lookup.stats_name IS NOT NULL THEN 'exact' WHEN score IS NOT NULL THEN 'fuzzy' END AS match_method
    FROM signed
    LEFT JOIN lookup USING (name_key)
    LEFT JOIN ({_best_matches("inexact", 85)}) best ON left_key = name_key
"""

UNMATCHED_BEST_CANDIDATES = f"""
    WITH lookup AS MATERIALIZED ({NAME_LOOKUP}), misses AS MATERIALIZED (
        SELECT * FROM ({_SIGNED_NAMES}) JOIN ({RESOLVED_NAMES}) USING (player_name) WHERE match_method IS NULL
    )
    SELECT player_name, stats_name AS best_candidate, score AS best_score, signing_count
    FROM misses LEFT JOIN ({_best_matches("misses", 0)}) ON left_key = name_key
"""

BORDERLINE_MATCHES = f"""
    SELECT player_name, matched_name, match_score, match_method, new_team, aav_m
    FROM ({MONTHLY_CONTRACTS}) JOIN ({RESOLVED_NAMES}) USING (player_name) WHERE match_score BETWEEN 85 AND 92
"""

_CONFIRMED = scored(
    f"SELECT *, {sort_words('left_key')} AS a, {sort_words('right_key')} AS b FROM votes WHERE net > 0"
)

REVIEWED_MATCHES = f"""
    WITH lookup AS MATERIALIZED ({NAME_LOOKUP}), signed AS MATERIALIZED ({_SIGNED_NAMES}), votes AS MATERIALIZED (
        SELECT {name_key("feed_name")} AS left_key, {name_key("stats_name")} AS right_key,
            sum(2 * same_player::INT - 1) AS net
        FROM name_reviews GROUP BY ALL
    ), inexact AS (FROM signed ANTI JOIN lookup USING (name_key)), candidates AS (
        SELECT name_key AS left_key, name_key AS right_key, 100 AS ratio, 100 AS score, 1 AS kind FROM lookup
        UNION ALL SELECT left_key, right_key, ratio, score, 2 FROM ({_CONFIRMED})
        UNION ALL SELECT *, 3 FROM ({similar_key_pairs("inexact", "lookup", 85)})
        ANTI JOIN (FROM votes WHERE net < 0) USING (left_key, right_key)
    ), best AS (
        SELECT DISTINCT ON (left_key) left_key, stats_name, score, kind
        FROM candidates JOIN lookup ON name_key = right_key ORDER BY kind, ratio DESC, right_key
    )
    SELECT player_name, stats_name AS candidate_name, score AS match_score,
        coalesce(['exact', 'confirmed', if(score >= 95, 'fuzzy', 'below_threshold')][kind], 'unmatched') AS status,
        coalesce(kind = 3 AND score <= 92, false) AS needs_review
    FROM signed LEFT JOIN best ON left_key = name_key
"""

CONTRACTS_WITH_PLAYER_ID = f"""
    SELECT c.*, (SELECT min(player_id) FROM ({SEASON_TOTALS}) WHERE player_display_name = c.player_name) AS player_id
    FROM ({MONTHLY_CONTRACTS}) c
"""

DISAMBIGUATED_SIGNINGS = f"""
    WITH candidates AS (
        SELECT s.*, {strip("t.player_id")} AS id,
            t.recent_team = s.old_team AS team_agrees, t.position = s.position AS position_agrees
        FROM ({MONTHLY_SIGNINGS}) s
        JOIN ({SEASON_TOTALS}) t ON nullif({name_key("s.player_name")}, '') = {name_key("t.player_display_name")}
        WHERE id <> ''
    )
    SELECT player_name, position, old_team, new_team, signed_date,
        count(DISTINCT id) OVER signing AS candidate_count, id AS player_id, team_agrees, position_agrees
    FROM candidates
    WINDOW signing AS (PARTITION BY player_name, position, old_team, new_team, signed_date)
    QUALIFY candidate_count > 1 AND row_number() OVER (signing ORDER BY team_agrees DESC, position_agrees DESC, id) = 1
"""

RECOVERED_FINANCIALS = f"""
    WITH orphans AS MATERIALIZED (
        SELECT DISTINCT player_name, {name_key("player_name")} AS name_key
        FROM ({ORDERED_CONTRACTS}) WHERE line_no IS NULL AND name_key <> ''
    ), lines AS MATERIALIZED (
        SELECT line_no, player_name AS sheet_name, {nan_to_null("aav_m")} AS aav_m, {name_key("player_name")} AS name_key
        FROM financials WHERE name_key <> ''
    )
    SELECT DISTINCT ON (player_name) player_name, line_no, sheet_name, score AS match_score, aav_m
    FROM ({similar_key_pairs("orphans", "lines", 85)})
    JOIN orphans ON orphans.name_key = left_key JOIN lines ON lines.name_key = right_key
    ORDER BY ratio DESC, left_key <> right_key, line_no
"""

NAME_VARIANT_CLUSTERS = f"""
    WITH RECURSIVE spellings AS MATERIALIZED (SELECT DISTINCT name_key FROM ({NAME_KEYS}) WHERE name_key <> ''),
    links AS MATERIALIZED ({similar_key_pairs("spellings", "spellings", 85)}),
    reached(name_key, other) AS (
        SELECT name_key, name_key FROM spellings
        UNION SELECT name_key, right_key FROM reached JOIN links ON left_key = other
    )
    SELECT name_key, min(other) AS cluster_key, count(*) AS cluster_size FROM reached GROUP BY name_key
"""

SIMILAR_FEED_AND_STATS_KEYS = f"""
    WITH in_feed AS (SELECT {name_key("player_name")} AS name_key FROM ({TRANSACTIONS})),
    in_stats AS (SELECT {name_key("player_display_name")} AS name_key FROM weekly_stats)
    SELECT left_key AS feed_key, right_key AS stats_key, score
    FROM ({similar_key_pairs("in_feed", "in_stats", 85)}) WHERE left_key <> right_key
"""

_SCORED_REVIEWS = scored(
    f"SELECT *, {sort_words(name_key('feed_name'))} AS a, {sort_words(name_key('stats_name'))} AS b FROM name_reviews"
)

NAME_PAIR_SCORES = f"SELECT review_id, ratio, score FROM ({_SCORED_REVIEWS})"

MATCH_THRESHOLD_SWEEP = f"""
    WITH verdicts AS MATERIALIZED (SELECT same_player, coalesce(score, -1) AS score FROM ({_SCORED_REVIEWS})),
    outcomes AS (
        SELECT range::INT AS threshold,
            (SELECT count(*) FROM verdicts WHERE same_player AND score >= range) AS true_matches,
            (SELECT count(*) FROM verdicts WHERE NOT same_player AND score >= range) AS false_matches,
            (SELECT count(*) FROM verdicts WHERE same_player AND score < range) AS missed_matches
        FROM range(101)
    )
    SELECT *, true_matches / nullif(true_matches + false_matches, 0) AS match_precision,
        true_matches / nullif(true_matches + missed_matches, 0) AS match_recall
    FROM outcomes
"""

UNSIGNED_FREE_AGENTS = f"""
    WITH last_moves AS (
        SELECT DISTINCT ON (name_key) {name_key("player_name")} AS name_key, *
        FROM ({TRANSACTIONS})
        WHERE feed_date <= DATE '2026-03-31' AND transaction_code IN ('REL', 'SGN', 'RSGN') AND name_key <> ''
        ORDER BY feed_date DESC, doc_id DESC, player_pos DESC, txn_pos DESC
    )
    SELECT name_key, m.player_name, old_team AS released_by, feed_date AS released_on, player_id, plays, epa_per_play
    FROM last_moves m
    LEFT JOIN ({NAME_LOOKUP}) USING (name_key)
    LEFT JOIN ({ONE_ROW_PER_NAME}) figures ON figures.player_name = stats_name
    WHERE transaction_code = 'REL'
"""
