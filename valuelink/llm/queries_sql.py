"""DuckDB equivalents for the parts of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_WORDS = _WORDS.replace(
    "text", f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
)

# Water-filling: with sources ordered by when they hit their cap, each yields a candidate share per unit weight,
# assuming all earlier sources are capped. The actual share is the maximum candidate.
SOURCE_TARGETS_SQL = f"""
    WITH sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source
    ),
    shares AS (
        SELECT (2 * sum(source_size) OVER open - 0.5 * sum(source_size) OVER ()) / sum(weight) OVER open AS share
        FROM sources
        WINDOW open AS (ORDER BY source_size / weight DESC, source ROWS UNBOUNDED PRECEDING)
    )
    SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(share) FROM shares))::DOUBLE AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

EXACT_NEIGHBOURS_SQL = """
    WITH scored AS (
        SELECT query.vec_id AS query_id, other.vec_id,
            list_cosine_similarity(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
        FROM embeddings query JOIN embeddings other ON query.vec_id != other.vec_id
        WHERE query.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored WHERE score IS NOT NULL QUALIFY rank <= 5
"""

# The empty string represents the end-of-sequence token.
UNIGRAM_SCORES_SQL = f"""
    WITH split AS MATERIALIZED (
        SELECT row_number() OVER () AS place, doc_id, list_append({_LOWER_CASE_WORDS}, '') AS tokens,
            coalesce(xor(4294967295, list_reduce(
                flatten([[ascii(digit) >> bit & 1 FOR bit IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
                lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384),
                4294967295
            )) % 7 = 2, false) AS held_out
        FROM documents
    ),
    tokens AS (SELECT place, doc_id, held_out, unnest(tokens) AS token FROM split),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
        sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY place, doc_id, held_out, train_tokens
"""

_TEXT_SEGMENTS = rf"regexp_split_to_array(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]')"

TOP_COLLOCATIONS_SQL = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest({_TEXT_SEGMENTS}), '[^\x20\x09]+') AS words
        FROM documents
    ),
    totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
    occurrences AS (
        SELECT lang, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS words
        FROM pieces, range(1, 6) sizes(size)
    ),
    counts AS MATERIALIZED (SELECT lang, words, count(*) AS a FROM occurrences GROUP BY ALL HAVING a >= 100),
    contained AS (
        SELECT lang, words[start:start + size - 1] AS words, a
        FROM counts, range(1, 5) starts(start), range(2, 5) sizes(size)
        WHERE size < len(counts.words) AND start + size - 1 <= len(counts.words)
    ),
    cuts AS (SELECT *, unnest(range(1, len(words))) AS cut FROM counts ANTI JOIN contained USING (lang, words, a)),
    scored AS (
        SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.a, head.a AS l, rest.a AS r, n,
            (1000::HUGEINT * whole.a * n // (head.a::HUGEINT * rest.a))::BIGINT AS score
        FROM cuts whole
        JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:cut]
        JOIN counts rest ON rest.lang = whole.lang AND rest.words = whole.words[cut + 1:]
        JOIN totals ON totals.lang = whole.lang
        QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, cut) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE lang
    FROM scored QUALIFY rank <= 2000
"""
