"""DuckDB SQL fragments shared by the ``_sql`` modules, written for readability rather than performance."""


def nan_to_null(column: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"if(isnan({column}), NULL, {column})"


def strip(text: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def strip_to_null(text: str) -> str:
    """Build an expression that trims whitespace and converts blank strings to null."""
    return f"nullif({strip(text)}, '')"


def round_half_even(value: str, scale: int) -> str:
    """Build an expression that rounds to ``scale`` decimal places using half-even rounding."""
    return f"round_even(round(({value}) * 1e{scale}, 7), 0) / 1e{scale}"


def name_key(name: str) -> str:
    """Build a name's normalized join key expression, tokenizing first into words and single non-word characters."""
    tokens = rf"regexp_extract_all(lower({name}), '(?s)[\pL\pN_]+|.')"
    without_suffixes = f"list_transform({tokens}, lambda piece: if(piece IN ('jr', 'sr', 'ii', 'iii', 'iv', 'v'), '', piece))"
    cleaned = f"regexp_replace(array_to_string({without_suffixes} || [''], ''), '[^a-z0-9 ]', '', 'g')"
    return f"if({name} IS NULL, NULL, trim(regexp_replace({cleaned}, ' +', ' ', 'g')))"


def sort_words(key: str) -> str:
    """Build an expression that sorts the key's tokens alphabetically."""
    return f"array_to_string(list_sort(string_split({key}, ' ')), ' ')"


def scored(pairs_query: str) -> str:
    """Extend ``pairs_query`` with the similarity ``ratio`` and ``score`` of its token-sorted columns ``a`` and ``b``.

    Similarity is based on the longest common subsequence (LCS). As ``b`` is scanned, ``ends[k]`` is the earliest
    position in ``a`` at which a common subsequence of ``k - 1`` characters can end (Hunt and Szymanski, 1977).
    """
    next_match = "(ends[k - 1] + nullif(instr(a[ends[k - 1] + 1:], b[place[1]]), 0))"
    step = f"list_filter([least(ends[k], {next_match}) FOR k IN range(1, len(ends) + 2)], lambda e: e IS NOT NULL)"
    positions = "[[j] FOR j IN range(0, length(b) + 1)]"
    lcs_length = f"len(list_reduce({positions}, lambda ends, place: {step})) - 1"
    return f"""
        SELECT *, round_even(ratio, 0)::INT AS score
        FROM (SELECT *, if(a = '' AND b = '', 100, 200 * ({lcs_length}) / (length(a) + length(b))) AS ratio FROM ({pairs_query}))
    """


def similar_key_pairs(left_table: str, right_table: str, threshold: int = 0) -> str:
    """Build a brute-force similarity join on ``name_key``, keeping pairs that score at least ``threshold``.

    A pair is pruned before scoring only if its Levenshtein distance, a lower bound on its indel distance, is too large.
    """
    left_keys, right_keys = (
        f"(SELECT DISTINCT name_key AS {key_alias}, {sort_words('name_key')} AS {sorted_alias} FROM {table})"
        for table, key_alias, sorted_alias in (
            (left_table, "left_key", "a"),
            (right_table, "right_key", "b"),
        )
    )
    prefilter = (
        f"levenshtein(a, b) * 100 <= {101 - threshold} * (length(a) + length(b))"
    )
    return f"""
        WITH reachable AS MATERIALIZED (SELECT * FROM {left_keys} JOIN {right_keys} ON {prefilter}),
        measured AS MATERIALIZED ({scored("FROM reachable")})
        SELECT left_key, right_key, ratio, score FROM measured WHERE score >= {threshold}
    """
