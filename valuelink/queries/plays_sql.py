"""DuckDB SQL equivalents of the ``plays`` queries."""

from valuelink.queries.feed_sql import ALL_SIGNINGS
from valuelink.queries.sql_fragments import name_key, nan_to_null, strip

_SCRIMMAGE = f"SELECT * REPLACE ({nan_to_null('epa')} AS epa) FROM play_by_play WHERE play_type IN ('pass', 'run')"

ROLE_CREDITS = f"""
    WITH scrimmage AS ({_SCRIMMAGE})
    SELECT * FROM (
        SELECT *, passer_player_id AS player_id, 'passer' AS role FROM scrimmage
        UNION ALL SELECT *, rusher_player_id, 'rusher' FROM scrimmage
        UNION ALL SELECT *, receiver_player_id, 'receiver' FROM scrimmage
    ) WHERE player_id IS NOT NULL
"""

_PLAYER_PLAYS = f"""
    SELECT DISTINCT season, game_id, play_id, game_date, player_id, epa FROM ({ROLE_CREDITS}) WHERE epa IS NOT NULL
"""

ROLE_EPA = f"""
    SELECT season, player_id, role,
        count(epa) AS plays,
        count(*) FILTER (epa > 0) AS success_count,
        coalesce(sum(epa), 0) AS epa_total,
        epa_total / nullif(plays, 0) AS epa_per_play,
        success_count / nullif(plays, 0) AS success_rate
    FROM ({ROLE_CREDITS})
    GROUP BY season, player_id, role
"""

PRIMARY_ROLES = f"""
    SELECT * FROM ({ROLE_EPA})
    QUALIFY row_number() OVER (
        PARTITION BY season, player_id ORDER BY plays DESC, role <> 'passer', role <> 'rusher'
    ) = 1
"""

PRIMARY_ROLE_EPA = (
    f"SELECT * EXCLUDE (season) FROM ({PRIMARY_ROLES}) WHERE season = 2025"
)

SEASON_OVER_SEASON_EPA = f"""
    SELECT cur.season, cur.player_id, cur.role, cur.plays, cur.epa_per_play,
        prev.plays AS previous_plays,
        prev.epa_per_play AS previous_epa_per_play,
        cur.epa_per_play - prev.epa_per_play AS epa_change
    FROM ({PRIMARY_ROLES}) cur
    LEFT JOIN ({ROLE_EPA}) prev
        ON prev.player_id = cur.player_id AND prev.role = cur.role AND prev.season = cur.season - 1
"""

ROLLING_PLAYER_FORM = f"""
    SELECT game_id, play_id, role, player_id,
        (count(*) OVER recent)::INT AS recent_plays,
        avg(epa) OVER recent AS recent_epa,
        avg((epa > 0)::INT) OVER recent AS recent_success_rate
    FROM (SELECT DISTINCT game_id, play_id, game_date, role, player_id, epa FROM ({ROLE_CREDITS}) WHERE epa IS NOT NULL)
    WINDOW recent AS (PARTITION BY player_id, role ORDER BY game_date, game_id, play_id ROWS 99 PRECEDING)
"""

FORM_AT_SIGNING = f"""
    WITH ids AS (
        SELECT {name_key("player_display_name")} AS name_key, min(player_id) AS player_id
        FROM weekly_stats WHERE {strip("player_id")} <> '' GROUP BY name_key HAVING name_key <> ''
    )
    SELECT s.player_name, s.position, s.old_team, s.new_team, s.signed_date, ids.player_id,
        count(p.epa) AS plays, avg(p.epa) AS epa_per_play
    FROM ({ALL_SIGNINGS}) s
    LEFT JOIN ids ON ids.name_key = {name_key("s.player_name")}
    LEFT JOIN ({_PLAYER_PLAYS}) p ON p.player_id = ids.player_id AND s.signed_date - p.game_date BETWEEN 1 AND 365
    GROUP BY ALL
"""

SEASON_PRODUCTION = f"""
    SELECT player_id, count(*) AS plays, sum(epa) AS epa_total FROM ({_PLAYER_PLAYS}) WHERE season = 2025 GROUP BY ALL
"""
