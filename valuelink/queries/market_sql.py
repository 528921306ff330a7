"""DuckDB SQL equivalents of the ``market`` queries."""

from valuelink.queries.plays_sql import SEASON_PRODUCTION
from valuelink.queries.sql_fragments import nan_to_null

_CONTRACTS = f"""(
    SELECT * REPLACE ({nan_to_null("aav")} AS aav, {nan_to_null("value_metric")} AS value_metric) FROM fact_contracts
)"""

_PERFORMANCE = f"""(
    SELECT player_id, plays, {nan_to_null("COLUMNS('epa_total|epa_per_play|success_rate')")} FROM fact_performance
)"""

TOP_VALUE_BY_POSITION = f"""
    SELECT position,
        (row_number() OVER (PARTITION BY position ORDER BY value_metric DESC, player_id))::INT AS value_rank,
        player_id, full_name, new_team, aav, value_metric
    FROM {_CONTRACTS} JOIN dim_players USING (player_id)
    WHERE value_metric IS NOT NULL AND position IS NOT NULL
    QUALIFY value_rank <= 10
"""

SPENDING_ROLLUP = f"""
    SELECT CASE grouping(t, p) WHEN 0 THEN 'position' WHEN 1 THEN 'team' ELSE 'league' END AS grain,
        coalesce(t, 'ALL') AS team, coalesce(p, 'ALL') AS position,
        count(*) AS contract_count, count(*) FILTER (value_tier = 'elite') AS elite_count,
        coalesce(sum(aav), 0) AS aav_sum,
        sum(epa_total) FILTER (priced) / sum(aav) FILTER (priced) AS epa_per_million
    FROM (
        SELECT coalesce(new_team, '') AS t, coalesce(position, '') AS p, value_tier, aav, epa_total,
            aav > 0 AND epa_total IS NOT NULL AS priced
        FROM {_CONTRACTS} LEFT JOIN dim_players USING (player_id) LEFT JOIN {_PERFORMANCE} USING (player_id)
    )
    GROUP BY ROLLUP (t, p)
"""

PRODUCTION_PER_DOLLAR = f"""
    SELECT player_id, coalesce(p.plays, 0) AS plays, coalesce(p.epa_total, 0) AS epa_total, aav,
        coalesce(p.epa_total, 0) / nullif(aav, 0) AS epa_per_million
    FROM {_CONTRACTS} LEFT JOIN ({SEASON_PRODUCTION}) p USING (player_id)
"""

POSITION_PERCENTILES = f"""
    SELECT player_id, position,
        percent_rank() OVER (PARTITION BY position ORDER BY epa_per_play) AS epa_percentile,
        percent_rank() OVER (PARTITION BY position ORDER BY aav) AS pay_percentile,
        median(aav) OVER (PARTITION BY position) AS median_aav
    FROM dim_players JOIN {_PERFORMANCE} USING (player_id) JOIN {_CONTRACTS} USING (player_id)
    WHERE position IS NOT NULL AND epa_per_play IS NOT NULL AND aav > 0
"""

COMPARABLE_CONTRACTS = f"""
    WITH points AS (
        SELECT player_id, position, aav, [
            coalesce(plays / nullif(stddev_pop(plays) OVER peers, 0), 0),
            coalesce(epa_per_play / nullif(stddev_pop(epa_per_play) OVER peers, 0), 0),
            coalesce(success_rate / nullif(stddev_pop(success_rate) OVER peers, 0), 0)
        ] AS point
        FROM dim_players JOIN {_PERFORMANCE} USING (player_id) LEFT JOIN {_CONTRACTS} USING (player_id)
        WHERE position IS NOT NULL AND plays + epa_per_play + success_rate IS NOT NULL
        WINDOW peers AS (PARTITION BY position)
    )
    SELECT p.player_id,
        (row_number() OVER (PARTITION BY p.player_id ORDER BY list_distance(p.point, c.point), c.player_id))::INT
            AS neighbour_rank,
        c.player_id AS comparable_id, list_distance(p.point, c.point) AS distance, c.aav AS comparable_aav
    FROM points p JOIN points c ON c.position = p.position AND c.player_id <> p.player_id AND c.aav > 0
    QUALIFY neighbour_rank <= 5
"""

METRIC_PROBLEMS = f"""
    SELECT player_id,
        CASE WHEN stored_metric IS NULL AND expected_metric IS NOT NULL THEN 'missing'
            WHEN expected_metric IS NULL AND stored_metric IS NOT NULL THEN 'unfounded'
            WHEN abs(stored_metric - expected_metric) > 0.00001 THEN 'stale' END AS problem,
        stored_metric, expected_metric
    FROM (
        SELECT player_id, value_metric AS stored_metric, epa_per_play / nullif(aav, 0) AS expected_metric
        FROM {_CONTRACTS} LEFT JOIN {_PERFORMANCE} USING (player_id)
    )
    WHERE problem IS NOT NULL
"""

_TOO_LONG = {
    "dim_players": "length(position) > 10 OR length(team_2025) > 10",
    "fact_performance": "false",
    "fact_contracts": "length(new_team) > 10 OR length(value_tier) > 20",
}

CONSTRAINT_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(player_id) AS missing_keys,
        count(player_id) FILTER (copies > 1) AS repeated_keys,
        count(player_id) FILTER (NOT known) AS unknown_players,
        count(*) FILTER ({length_violation}) AS texts_too_long
    FROM (
        SELECT *, count(*) OVER (PARTITION BY player_id) AS copies,
            EXISTS (FROM dim_players d WHERE d.player_id = t.player_id) AS known
        FROM {table} t
    )
    """ for table, length_violation in _TOO_LONG.items())

TABLE_ROW_COUNTS = f"SELECT table_name, row_count FROM ({CONSTRAINT_REPORT})"
