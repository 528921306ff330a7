"""DuckDB SQL reference implementations of the ``feed`` queries."""

from valuelink.queries.sql_fragments import name_key, nan_to_null, strip

SIGNING_COLUMNS = "player_name, position, old_team, new_team, signed_date"
TERM_COLUMNS = "contract_years, total_value_m, aav_m"
CONTRACT_ORDER = "signed_date, place, line_no"

# Expected type at each JSON path in a page. Missing and null values are also allowed.
_EXPECTED_JSON_TYPES = {
    "[*]": "OBJECT",
    "[*].name": "VARCHAR",
    "[*].position": "VARCHAR",
    "[*].transactions": "ARRAY",
    "[*].transactions[*]": "OBJECT",
    "[*].transactions[*].transaction_code": "VARCHAR",
    "[*].transactions[*].from_team": "OBJECT",
    "[*].transactions[*].from_team.alias": "VARCHAR",
    "[*].transactions[*].to_team": "OBJECT",
    "[*].transactions[*].to_team.alias": "VARCHAR",
}
_MATCHES_SCHEMA = " AND ".join(
    f"list_has_all(['{kind}', 'NULL'], json_type(doc, '$.players{path}'))"
    for path, kind in _EXPECTED_JSON_TYPES.items()
)

_PAGES = f"""
    SELECT *, coalesce(
        json_type(doc) = 'OBJECT'
            AND coalesce(json_type(doc, '$.players'), 'NULL') IN ('ARRAY', 'NULL')
            AND {_MATCHES_SCHEMA},
        false
    ) AS readable
    FROM (SELECT *, if(json_valid(body), body, NULL) AS doc FROM transaction_feed)
"""

TRANSACTIONS = f"""
    WITH players AS (
        SELECT doc_id, feed_date, unnest(items) AS player, generate_subscripts(items, 1) - 1 AS player_pos
        FROM (SELECT *, json_extract(doc, '$.players[*]') AS items FROM ({_PAGES}) WHERE readable)
    ), moves AS (
        SELECT *, unnest(items) AS txn, generate_subscripts(items, 1) - 1 AS txn_pos
        FROM (SELECT *, json_extract(player, '$.transactions[*]') AS items FROM players)
    )
    SELECT doc_id, player_pos::INT AS player_pos, txn_pos::INT AS txn_pos, feed_date,
        coalesce(player ->> '$.name', '') AS player_name,
        coalesce(player ->> '$.position', '') AS position,
        coalesce(txn ->> '$.transaction_code', '') AS transaction_code,
        coalesce(txn ->> '$.from_team.alias', '') AS old_team,
        coalesce(txn ->> '$.to_team.alias', '') AS new_team
    FROM moves
"""

ALL_SIGNINGS = f"""
    SELECT player_name, position, old_team, new_team, feed_date AS signed_date,
        min([doc_id, player_pos, txn_pos]) AS place
    FROM ({TRANSACTIONS}) WHERE transaction_code IN ('SGN', 'RSGN') GROUP BY ALL
"""

_IN_MONTH = "signed_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'"

MONTHLY_SIGNINGS = f"SELECT {SIGNING_COLUMNS} FROM ({ALL_SIGNINGS}) WHERE {_IN_MONTH}"

SHEET = f"""
    SELECT line_no, {strip("lower(nullif(player_name, ''))")} AS join_key, contract_years,
        {nan_to_null("total_value_m")} AS total_value_m, {nan_to_null("aav_m")} AS aav_m
    FROM financials
"""

ALL_CONTRACTS = f"""
    SELECT {SIGNING_COLUMNS}, {TERM_COLUMNS}, place, line_no
    FROM ({ALL_SIGNINGS}) LEFT JOIN ({SHEET}) ON join_key = {strip("lower(player_name)")}
"""

ORDERED_CONTRACTS = f"SELECT * FROM ({ALL_CONTRACTS}) WHERE {_IN_MONTH}"

MONTHLY_CONTRACTS = (
    f"SELECT {SIGNING_COLUMNS}, {TERM_COLUMNS} FROM ({ORDERED_CONTRACTS})"
)

PREVIEW_CONTRACTS = f"""
    SELECT (row_number() OVER (ORDER BY {CONTRACT_ORDER}))::INT AS row_no, {SIGNING_COLUMNS}, {TERM_COLUMNS}
    FROM ({ORDERED_CONTRACTS}) QUALIFY row_no <= 10
"""

FINANCIAL_COVERAGE = f"""
    SELECT true AS has_sheet, count(*) AS contract_count,
        count(aav_m) AS with_aav, count(*) - count(aav_m) AS without_aav
    FROM ({MONTHLY_CONTRACTS})
    UNION ALL SELECT false, count(*), 0, count(*) FROM ({MONTHLY_SIGNINGS})
"""

CONTRACTS_PER_MONTH = f"""
    SELECT date_trunc('month', signed_date)::DATE AS month_start, count(DISTINCT ({SIGNING_COLUMNS})) AS signing_count,
        count(*) AS contract_count, count(aav_m) AS with_aav, sum(aav_m) AS aav_sum
    FROM ({ALL_CONTRACTS}) GROUP BY month_start
"""

FEED_DAY_COVERAGE = f"""
    WITH days AS (
        SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE AS feed_date
        FROM transaction_feed
    ), per_page AS (SELECT doc_id, count(*) AS transactions FROM ({TRANSACTIONS}) GROUP BY doc_id)
    SELECT feed_date, count(doc_id) AS page_count,
        count(doc_id) FILTER (body IS NULL) AS unpublished_pages,
        count(body) FILTER (NOT readable) AS unreadable_pages,
        count(*) FILTER (fetched_at::DATE - feed_date > 1) AS late_pages,
        coalesce(sum(transactions), 0)::BIGINT AS transaction_count
    FROM days LEFT JOIN ({_PAGES}) USING (feed_date) LEFT JOIN per_page USING (doc_id)
    GROUP BY feed_date
"""

AUDIT_FINANCIALS = f"""
    WITH signed AS (SELECT DISTINCT {strip("lower(player_name)")} AS signed_key FROM ({MONTHLY_SIGNINGS})),
    lines AS (
        SELECT *, count(*) OVER (PARTITION BY join_key) AS namesakes
        FROM ({SHEET}) LEFT JOIN signed ON signed_key = join_key
    )
    SELECT * FROM (
        SELECT line_no, unnest([
            CASE WHEN coalesce(join_key, '') = '' THEN 'no_name' END,
            CASE WHEN join_key <> '' AND namesakes > 1 THEN 'repeated_name' END,
            CASE WHEN join_key <> '' AND signed_key IS NULL THEN 'no_signing' END,
            CASE WHEN aav_m IS NULL THEN 'no_aav' END,
            CASE WHEN aav_m <= 0 THEN 'aav_not_positive' END,
            CASE WHEN contract_years > 0 AND abs(aav_m - total_value_m / contract_years) > 0.01 THEN 'aav_mismatch' END
        ]) AS problem
        FROM lines
    ) WHERE problem IS NOT NULL
"""

DAILY_ROSTERS = f"""
    WITH moves AS MATERIALIZED (
        SELECT {name_key("player_name")} AS player, feed_date,
            row_number() OVER (ORDER BY feed_date, doc_id, player_pos, txn_pos) AS place,
            CASE transaction_code WHEN 'REL' THEN '' WHEN 'IR' THEN nullif(old_team, '') ELSE nullif(new_team, '')
                END AS named_team,
            CASE transaction_code WHEN 'REL' THEN 'free_agent' WHEN 'IR' THEN 'injured'
                WHEN 'PSQ' THEN 'practice_squad' ELSE 'active' END AS new_status
        FROM ({TRANSACTIONS}) WHERE transaction_code IN ('SGN', 'RSGN', 'TRD', 'ACT', 'IR', 'PSQ', 'REL')
    ),
    days AS (
        SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE AS roster_date
        FROM transaction_feed
    ),
    states AS (
        SELECT roster_date, player, coalesce(max_by(named_team, place) FILTER (named_team IS NOT NULL), '') AS team,
            max_by(new_status, place) AS status
        FROM days JOIN moves ON feed_date <= roster_date WHERE player <> '' GROUP BY ALL
    )
    SELECT roster_date, team, status, count(*) AS player_count,
        count(*) FILTER (day_before IS DISTINCT FROM [team, status]) AS entered
    FROM (SELECT *, lag([team, status]) OVER (PARTITION BY player ORDER BY roster_date) AS day_before FROM states)
    GROUP BY ALL
"""
