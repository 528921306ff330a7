"""DuckDB SQL equivalents of the ``warehouse`` queries."""

from valuelink.queries.feed_sql import CONTRACT_ORDER
from valuelink.queries.sql_fragments import (
    nan_to_null,
    round_half_even,
    strip,
    strip_to_null,
)
from valuelink.queries.statistics_sql import PLAYER_STATS, STATS_ORDER
from valuelink.queries.valuation_sql import VALUED
from valuelink.schemas import DOUBLE, STAR_SCHEMAS

_DOUBLE_COLUMNS = [
    field.name
    for schema in STAR_SCHEMAS.values()
    for field in schema
    if field.dataType == DOUBLE
]


def _refresh_ctes(keep_stored: bool) -> str:
    """Build each table's CTEs: existing rows (``old_``), valid input (``batch_``) and upsert result (``new_``)."""

    def build_upsert_ctes(table: str) -> str:
        return f"""
            old_{table} AS (SELECT * FROM {table} WHERE {keep_stored}),
            new_{table} AS (FROM batch_{table} UNION ALL FROM old_{table} ANTI JOIN batch_{table} USING (player_id))
        """

    return f"""
        WITH chosen AS (
            SELECT DISTINCT ON (id) {strip("player_id")} AS id, * FROM ({PLAYER_STATS})
            WHERE id <> '' ORDER BY plays DESC NULLS LAST, {STATS_ORDER}
        ), offered_players AS (
            SELECT id AS player_id, {strip_to_null("player_name")} AS full_name,
                {strip_to_null("position")} AS position,
                NULL::SMALLINT AS age, {strip_to_null("recent_team")} AS team_2025
            FROM chosen
        ), batch_dim_players AS (
            FROM offered_players WHERE greatest(length(position), length(team_2025), 0) <= 10
        ), {build_upsert_ctes("dim_players")},
        batch_fact_performance AS (
            SELECT id AS player_id, season::SMALLINT AS season, plays::INT AS plays,
                {round_half_even("epa_total", 6)} AS epa_total,
                {round_half_even("epa_per_play", 6)} AS epa_per_play,
                {round_half_even("success_rate", 6)} AS success_rate,
                (passing_touchdowns + rushing_touchdowns + receiving_touchdowns)::INT AS touchdowns,
                {round_half_even("fantasy_points", 2)} AS fantasy_pts
            FROM chosen WHERE id IN (SELECT player_id FROM new_dim_players)
        ), {build_upsert_ctes("fact_performance")},
        offered_contracts AS (
            SELECT {strip("player_id")} AS id, {strip_to_null("new_team")} AS team, * FROM ({VALUED}) WHERE id <> ''
        ), batch_fact_contracts AS (
            SELECT DISTINCT ON (id) id AS player_id, team AS new_team, contract_years::SMALLINT AS contract_years,
                {round_half_even("total_value_m", 6)} AS total_value,
                {round_half_even("aav_m", 6)} AS aav,
                {round_half_even("value_metric", 6)} AS value_metric,
                value_tier, month(signed_date)::SMALLINT AS signing_month
            FROM offered_contracts
            WHERE coalesce(length(team), 0) <= 10 AND id IN (SELECT player_id FROM new_dim_players)
            ORDER BY {CONTRACT_ORDER}
        ), {build_upsert_ctes("fact_contracts")}
    """


REFRESH = _refresh_ctes(keep_stored=True)

REFRESHED_DIM_PLAYERS = f"{REFRESH} SELECT * FROM new_dim_players"

REFRESHED_FACT_PERFORMANCE = f"{REFRESH} SELECT * FROM new_fact_performance"

REFRESHED_FACT_CONTRACTS = f"{REFRESH} SELECT * FROM new_fact_contracts"

REFRESHED_STAR = f"""
    {REFRESH}
    SELECT * FROM new_dim_players
    LEFT JOIN new_fact_performance USING (player_id) LEFT JOIN new_fact_contracts USING (player_id)
"""

PUBLISHED_STAR = f"""
    SELECT * REPLACE ({", ".join(f"{nan_to_null(name)} AS {name}" for name in _DOUBLE_COLUMNS)})
    FROM dim_players
    LEFT JOIN fact_performance USING (player_id)
    LEFT JOIN (FROM fact_contracts WHERE (length(new_team) > 10 OR length(value_tier) > 20) IS NOT TRUE)
        USING (player_id)
    WHERE greatest(length(position), length(team_2025), 0) <= 10
"""

ROW_BOUNDS_REPORT = f"""
    {REFRESH}, counts(table_name, rows_upserted, row_count, min_rows, max_rows) AS (
        SELECT 'dim_players', (SELECT count(*) FROM batch_dim_players), count(*), 1500::BIGINT, 2000::BIGINT
        FROM new_dim_players
        UNION ALL SELECT 'fact_performance', (SELECT count(*) FROM batch_fact_performance), count(*), 1500, 2000
        FROM new_fact_performance
        UNION ALL SELECT 'fact_contracts', (SELECT count(*) FROM batch_fact_contracts), count(*), 30, 60
        FROM new_fact_contracts
    )
    SELECT *, row_count BETWEEN min_rows AND max_rows AS within_bounds FROM counts
"""

FIRST_LOAD_COLUMNS = _refresh_ctes(keep_stored=False) + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count, count({field.name}) AS filled_count
    FROM new_{table}
    """
    for table, schema in STAR_SCHEMAS.items()
    for ordinal, field in enumerate(schema, start=1)
)

REJECTED_LOAD_ROWS = f"""
    {REFRESH}
    SELECT 'dim_players' AS table_name, player_id, 'position_too_long' AS reason
    FROM offered_players WHERE length(position) > 10
    UNION SELECT 'dim_players', player_id, 'team_too_long' FROM offered_players WHERE length(team_2025) > 10
    UNION SELECT 'fact_performance', id, 'unknown_player' FROM chosen ANTI JOIN new_dim_players d ON d.player_id = id
    UNION SELECT 'fact_contracts', id, 'team_too_long' FROM offered_contracts WHERE length(team) > 10
    UNION SELECT 'fact_contracts', id, 'unknown_player'
    FROM offered_contracts ANTI JOIN new_dim_players d ON d.player_id = id
"""

DIMENSION_CHANGE_LOG = f"""
    {REFRESH}, compared AS (
        SELECT player_id, o.player_id IS NULL AS is_new, n.player_id IS NULL AS is_untouched, concat_ws(',',
            CASE WHEN o.full_name IS DISTINCT FROM n.full_name THEN 'full_name' END,
            CASE WHEN o.position IS DISTINCT FROM n.position THEN 'position' END,
            CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
            CASE WHEN o.team_2025 IS DISTINCT FROM n.team_2025 THEN 'team_2025' END
        ) AS differing
        FROM dim_players o FULL JOIN batch_dim_players n USING (player_id)
    )
    SELECT player_id,
        CASE WHEN is_new THEN 'inserted' WHEN is_untouched THEN 'retained'
            WHEN differing = '' THEN 'unchanged' ELSE 'updated' END AS change_type,
        if(change_type = 'updated', differing, NULL) AS changed_columns
    FROM compared
"""

TIER_MIGRATION = f"""
    {REFRESH}
    SELECT if(o.player_id IS NULL, 'absent', coalesce(o.value_tier, 'unvalued')) AS old_tier,
        coalesce(n.value_tier, 'unvalued') AS new_tier, count(*) AS player_count
    FROM new_fact_contracts n LEFT JOIN fact_contracts o ON o.player_id = n.player_id
    GROUP BY ALL
"""
