"""DuckDB SQL equivalents of the ``statistics`` queries."""

from valuelink.queries.plays_sql import PRIMARY_ROLES
from valuelink.queries.sql_fragments import nan_to_null, round_half_even, strip

_IDENTITY_COLUMNS = (
    "player_id, player_name, player_display_name, position, recent_team, season"
)
_EFFICIENCY_COLUMNS = "plays, epa_total, epa_per_play, success_rate"
STATS_ORDER = "player_id, player_name_abbr, player_name, position, recent_team"


def _latest_season(season: int) -> str:
    return (
        f"(SELECT max(season) FROM weekly_stats WHERE season BETWEEN 1999 AND {season})"
    )


def _totals(season: int) -> str:
    return f"""
        SELECT {_IDENTITY_COLUMNS},
            coalesce(sum(COLUMNS('^(week|attempts|carries|receptions|return_tds|.*_yards|.*_touchdowns)$')), 0)::BIGINT,
            coalesce(sum({nan_to_null("COLUMNS('^(target_share|fantasy_points.*)$')")}), 0),
            season AS weekly_source_season
        FROM weekly_stats
        WHERE season = {_latest_season(season)}
            AND player_id || player_name || player_display_name || position || recent_team IS NOT NULL
        GROUP BY {_IDENTITY_COLUMNS}
    """


def _stats(season: int) -> str:
    return f"""
        SELECT totals.* RENAME (player_name AS player_name_abbr, player_display_name AS player_name), {_EFFICIENCY_COLUMNS}
        FROM ({_totals(season)}) totals
        LEFT JOIN ({PRIMARY_ROLES}) roles ON roles.player_id = totals.player_id AND roles.season = {season}
    """


SEASON_TOTALS = _totals(2025)

PLAYER_STATS = _stats(2025)

PLAYER_STATS_FALLBACK = f"""
    SELECT {STATS_ORDER}, season, weekly_source_season, fantasy_points, {_EFFICIENCY_COLUMNS} FROM ({_stats(2023)})
"""

PLAYERS_WITHOUT_STATS = f"""
    SELECT player_id, role, plays, epa_total,
        if(player_id IN (SELECT player_id FROM weekly_stats WHERE season = {_latest_season(2025)}),
            'incomplete_rows', 'no_weekly_rows') AS reason
    FROM ({PRIMARY_ROLES}) ANTI JOIN ({SEASON_TOTALS}) USING (player_id)
    WHERE season = 2025
"""

BACKFILL_SEASON_STATS = f"""
    WITH weeks AS (
        SELECT *, count(player_display_name) OVER (PARTITION BY season) > 0 AS named
        FROM weekly_stats WHERE season >= 1999
    ), totals AS (
        SELECT season, player_id,
            if(named, player_display_name, weeks.player_name) AS player_name,
            if(named, weeks.player_name, NULL) AS player_name_abbr,
            position, recent_team,
            coalesce(sum(COLUMNS('_yards$')), 0)::BIGINT,
            coalesce(sum({nan_to_null("fantasy_points")}), 0) AS fantasy_points
        FROM weeks
        WHERE player_id || weeks.player_name || position || recent_team IS NOT NULL
            AND (player_display_name IS NOT NULL OR NOT named)
        GROUP BY 1, 2, 3, 4, 5, 6
    )
    SELECT totals.*, {_EFFICIENCY_COLUMNS} FROM totals LEFT JOIN ({PRIMARY_ROLES}) USING (season, player_id)
"""

_IDENTIFIED_WEEKS = f"""
    SELECT {strip("w.player_id")} AS player_id, season, week, recent_team,
        {nan_to_null("fantasy_points")} AS fantasy_points, published_at
    FROM weekly_stats w WHERE {strip("w.player_id")} <> ''
"""

CURRENT_WEEKS = f"""
    SELECT * FROM ({_IDENTIFIED_WEEKS})
    QUALIFY row_number() OVER (
        PARTITION BY player_id, season, week
        ORDER BY published_at DESC, fantasy_points DESC NULLS LAST, recent_team DESC NULLS LAST
    ) = 1
"""

PLAYER_TEAM_HISTORY = f"""
    WITH weeks AS (
        SELECT player_id, season, week, first(recent_team ORDER BY published_at DESC, recent_team DESC) AS team
        FROM ({_IDENTIFIED_WEEKS}) WHERE recent_team IS NOT NULL GROUP BY ALL
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season, week)
            - row_number() OVER (PARTITION BY player_id, team ORDER BY season, week) AS run
        FROM weeks
    ), spells AS (
        SELECT player_id, team, min([season, week]) AS began, max([season, week]) AS ended, count(*) AS week_count
        FROM runs GROUP BY player_id, team, run
    )
    SELECT player_id, (row_number() OVER (PARTITION BY player_id ORDER BY began))::INT AS spell_no, team,
        began[1] AS first_season, began[2] AS first_week, ended[1] AS last_season, ended[2] AS last_week, week_count,
        began = max(began) OVER (PARTITION BY player_id) AS is_current
    FROM spells
"""

TRADED_PLAYER_TOTALS = f"""
    SELECT player_id,
        string_agg(DISTINCT recent_team, ',' ORDER BY recent_team) AS teams,
        sum(passing_touchdowns + rushing_touchdowns + receiving_touchdowns)::BIGINT AS touchdowns,
        {round_half_even("sum(t.fantasy_points)", 2)} AS fantasy_points,
        {round_half_even("sum(t.fantasy_points) FILTER (place > 1)", 2)} AS points_left_out
    FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY {_IDENTITY_COLUMNS}) AS place
        FROM ({SEASON_TOTALS}) WHERE {strip("player_id")} <> ''
    ) t
    GROUP BY player_id HAVING count(DISTINCT recent_team) > 1
"""

ALL_NULL_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, of_season AS season, column_name, row_count
    FROM (
        UNPIVOT (
            SELECT season AS of_season, count(*) AS row_count,
                count(nullif(typeof(COLUMNS(*)) || COLUMNS(*)::TEXT, 'DOUBLEnan'))
            FROM {table} t GROUP BY t.season
        ) ON COLUMNS(* EXCLUDE (of_season, row_count)) INTO NAME column_name VALUE filled
    ) WHERE filled = 0
    """ for table in ("weekly_stats", "play_by_play"))

_PLAY_STAT_COLUMNS = (
    "attempts",
    "passing_yards",
    "carries",
    "rushing_yards",
    "receiving_yards",
)

GAP_FILLED_WEEKS = f"""
    WITH plays AS (SELECT DISTINCT ON (game_id, play_id) * FROM play_by_play WHERE play_type IN ('pass', 'run')),
    credits AS (
        SELECT season, week, coalesce(yards_gained, 0) AS yards, unnest(['passer', 'rusher', 'receiver']) AS role,
            unnest([passer_player_id, rusher_player_id, receiver_player_id]) AS raw_id
        FROM plays
    ),
    weeks AS (
        SELECT {strip("raw_id")} AS player_id, season, week, 'rebuilt' AS origin,
            count(*) FILTER (role = 'passer') AS attempts, sum(if(role = 'passer', yards, 0))::BIGINT AS passing_yards,
            count(*) FILTER (role = 'rusher') AS carries, sum(if(role = 'rusher', yards, 0))::BIGINT AS rushing_yards,
            sum(if(role = 'receiver', yards, 0))::BIGINT AS receiving_yards
        FROM credits GROUP BY ALL
        UNION ALL (
            SELECT DISTINCT ON (id, season, week) {strip("player_id")} AS id, season, week, 'published',
                {", ".join(_PLAY_STAT_COLUMNS)}
            FROM weekly_stats
            ORDER BY published_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in _PLAY_STAT_COLUMNS)}
        )
    )
    SELECT * EXCLUDE (yards), yards - lead(yards) OVER sources AS yards_gap
    FROM (SELECT *, coalesce(list_sum([passing_yards, rushing_yards, receiving_yards]), 0)::BIGINT AS yards FROM weeks)
    WHERE player_id <> ''
    WINDOW sources AS (PARTITION BY player_id, season, week ORDER BY origin)
    QUALIFY row_number() OVER sources = 1
"""
