"""DuckDB SQL equivalents of the ``valuation`` queries."""

from valuelink.queries.feed_sql import (
    CONTRACT_ORDER,
    MONTHLY_CONTRACTS,
    ORDERED_CONTRACTS,
    TERM_COLUMNS,
)
from valuelink.queries.names_sql import (
    ONE_ROW_PER_NAME,
    RESOLVED_NAMES,
    UNMATCHED_BEST_CANDIDATES,
)
from valuelink.queries.sql_fragments import strip

_MATCHED = f"""
    SELECT c.player_name, c.position AS position_x, old_team, new_team, signed_date, line_no, {TERM_COLUMNS},
        match_score, match_method, figures.* EXCLUDE (player_name) RENAME (position AS position_y), place
    FROM ({ORDERED_CONTRACTS}) c
    JOIN ({RESOLVED_NAMES}) resolved ON resolved.player_name = c.player_name
    LEFT JOIN ({ONE_ROW_PER_NAME}) figures ON figures.player_name = matched_name
"""

VALUED = f"""
    SELECT *, epa_per_play / nullif(aav_m, 0) AS value_metric,
        CASE WHEN value_metric > 0.15 THEN 'elite' WHEN value_metric > 0.05 THEN 'solid'
            WHEN value_metric > 0 THEN 'fair' WHEN value_metric <= 0 THEN 'overpaid' END AS value_tier
    FROM ({_MATCHED})
"""

MATCHED_CONTRACTS = f"SELECT * EXCLUDE (place) FROM ({_MATCHED})"

MATCH_SUMMARY = f"""
    SELECT *, total_rows = contract_rows AS rows_preserved FROM (
        SELECT count(*) FILTER (match_method = 'exact') AS exact_rows,
            count(*) FILTER (match_method = 'fuzzy') AS fuzzy_rows,
            count(*) FILTER (match_method IS NULL) AS unmatched_rows,
            count(*) AS total_rows,
            (SELECT count(*) FROM ({MONTHLY_CONTRACTS})) AS contract_rows
        FROM ({_MATCHED})
    )
"""

VALUED_CONTRACTS = f"""
    SELECT player_name, position_x AS position, old_team, new_team, signed_date, line_no, {TERM_COLUMNS},
        player_id, plays, epa_per_play, value_metric, value_tier
    FROM ({VALUED})
"""

TOP_VALUE_SIGNINGS = f"""
    SELECT (row_number() OVER (ORDER BY value_metric DESC NULLS LAST, {CONTRACT_ORDER}))::INT AS value_rank,
        player_name, aav_m, epa_per_play, value_metric, value_tier
    FROM ({VALUED}) QUALIFY value_rank <= 10
"""

SCORED_VALUE_REPORT = f"""
    SELECT player_name, position_x AS position, old_team, new_team, signed_date, line_no, aav_m,
        player_id, epa_per_play, value_metric, value_tier, candidate_name, score AS match_score, match_method,
        coalesce(score BETWEEN 85 AND 92, false) AS needs_review,
        row_number() OVER (ORDER BY value_metric DESC NULLS LAST, {CONTRACT_ORDER}) AS value_rank
    FROM ({VALUED}) JOIN (
        SELECT player_name, matched_name, match_score FROM ({RESOLVED_NAMES}) WHERE match_method IS NOT NULL
        UNION ALL SELECT player_name, best_candidate, best_score FROM ({UNMATCHED_BEST_CANDIDATES})
    ) candidates(player_name, candidate_name, score) USING (player_name)
"""

TIER_HISTOGRAM = f"""
    SELECT tier, sort_order, count(counted) AS contract_count
    FROM (
        VALUES ('overpaid', 1), ('fair', 2), ('solid', 3), ('elite', 4), ('null', 5), ('total', 6)
    ) tiers(tier, sort_order)
    LEFT JOIN (SELECT unnest([coalesce(value_tier, 'null'), 'total']) AS counted FROM ({VALUED})) ON counted = tier
    GROUP BY tier, sort_order
"""

QUALIFIED_VALUE_RANKING = f"""
    WITH regular_weeks AS (SELECT * FROM weekly_stats WHERE season_type = 'REG'),
    regular_plays AS (SELECT * FROM play_by_play WHERE season_type = 'REG')
    SELECT player_id, row_number() OVER (ORDER BY value_metric DESC, player_id) AS value_rank,
        player_name, new_team, plays, aav_m, value_metric, value_tier
    FROM (
        WITH weekly_stats AS (FROM regular_weeks), play_by_play AS (FROM regular_plays)
        SELECT DISTINCT ON (player_id) * FROM ({VALUED})
        WHERE plays >= 100 AND value_metric IS NOT NULL AND {strip("player_id")} <> ''
        ORDER BY {CONTRACT_ORDER}
    )
"""

TEAM_NET_PRODUCTION = f"""
    WITH moves AS MATERIALIZED (
        SELECT old_team, new_team, coalesce(epa_total, 0) AS epa
        FROM (
            SELECT DISTINCT ON (player_id) * FROM ({VALUED}) WHERE {strip("player_id")} <> '' ORDER BY {CONTRACT_ORDER}
        )
        WHERE old_team <> new_team
    )
    SELECT team, count(gained) AS arrivals, count(lost) AS departures,
        coalesce(sum(gained), 0) AS epa_gained, coalesce(sum(lost), 0) AS epa_lost, epa_gained - epa_lost AS net_epa
    FROM (
        SELECT new_team AS team, epa AS gained FROM moves
        UNION ALL BY NAME SELECT old_team AS team, epa AS lost FROM moves
    )
    WHERE team <> '' GROUP BY team
"""

SKIPPED_CONTRACTS = f"""
    SELECT player_name, position_x AS position, old_team, new_team, signed_date, line_no, {TERM_COLUMNS},
        if(match_method IS NULL, 'unmatched', 'blank_id') AS reason
    FROM ({_MATCHED}) WHERE coalesce({strip("player_id")}, '') = ''
"""
