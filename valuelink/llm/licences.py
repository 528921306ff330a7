"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences. Those containing legal keywords are normalised and mapped to known sentence
identifiers, and the identifier sequence is matched against ordered rules. This distinguishes licences that differ by
a single clause and avoids treating a mention of a licence as a grant. No shuffle is required.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelink.llm import licence_rules as known
from valuelink.llm.batches import sanitised_text, with_computed
from valuelink.llm.licence_terms import (
    UNKNOWN_LICENCE,
    category,
    extract_licence_ids,
    parse_licence_list,
)

# Maximum characters of unrelated text, such as a list number or an address, between two sentences of one licence.
MAX_GAP = 300

_LEGAL = re.compile(known.LEGAL_WORDS, re.IGNORECASE)
_LICENCE_KEYWORDS = re.compile("licens|warrant|redistribut")
_SENTENCE_END = re.compile(
    r"""[.!?:](?<!\bv\.)(?<!\bver\.)(?<!\binc\.)(?<!\bltd\.)
        (?<!identifier:)(?<!licen[cs]e:)(?<!free\ssoftware:)["')]*(?=\s|\Z)
        |;(?=\W{1,20}you\W+may\W+not\b)|\n[^\w\n]*(?=\n)|\Z""",
    re.IGNORECASE | re.VERBOSE,
)
_LINE = re.compile(r"[\w©][^\n]*")
_NORMALISATION_RULES = (
    (re.compile(r"(?:https?://|www\.)\S+"), " url "),
    (re.compile(r"^(?:\d|[a-d])\) "), ""),
    (re.compile(r"©|\(c\)"), " copyright "),
    (re.compile("licenc"), "licens"),
    (re.compile(r"(?:\b|(?<=gpl))(?:version\b|ver\b\.?|v\.?(?= ?\d))"), " v "),
    (re.compile(r"(?:[^\w.+]|_|(?<!\d)\.|\.(?!\d))+"), " "),
)

_SPDX_TAG = re.compile(
    r"identifier[^\w(]+([\w.:+()-]+(?: +(?:AND|OR|WITH) +[\w.:+()-]+)*)", re.IGNORECASE
)
_GRANT_PHRASE = re.compile(
    r"licensed\s(?:to\syou\s)?under\s(?:the\sterms\s(?:and\sconditions\s)?of\s)?\Z"
)
_BACK_REFERENCE = re.compile(
    r"(?:this|these|that|such|the same|the license|the terms|terms)\b"
)

# A known sentence may wrap across lines, and its text segment may include other lines that have no full stop.
_PATTERNS = {
    identifier: re.compile(
        f"(?:{pattern.replace(' ', r'\s')})$", re.DOTALL | re.MULTILINE
    )
    for identifier, pattern in known.SENTENCE_PATTERNS.items()
}
# Encode each sentence as one character so that rules can be matched as regular expressions.
_SENTENCE_SYMBOLS = {
    identifier: chr(0x100 + index)
    for index, identifier in enumerate(known.SENTENCE_PATTERNS)
}
_COMPILED_RULES = [
    (
        rule,
        re.compile(
            re.sub(
                r"(\w+)(\??) ?",
                lambda match: _SENTENCE_SYMBOLS[match[1]] + match[2],
                rule.sentences,
            )
        ),
    )
    for rule in known.RULES
]


class LegalSentence(NamedTuple):
    """A legal sentence and its ``terms`` as an SPDX expression. ``identifier`` is None if it is unrecognised."""

    identifier: str | None
    start: int
    end: int
    terms: str = ""


class LicenceMatch(NamedTuple):
    """A detected licence with the matching rule, its offsets and the ``terms`` of the full notice that names it."""

    licence: str
    rule: str
    start: int
    end: int
    terms: str


def detect_licences(documents: DataFrame, text: str = "text") -> DataFrame:
    """Scan the full text of each document for licences and add the following columns.

    - ``licence_matches``: each detected ``licence`` in text order, with its ``rule``, zero-based code point offsets
      ``start`` (inclusive) and ``end`` (exclusive), and the ``terms`` of its notice, such as ``MIT OR Apache-2.0``.
      Licences use SPDX identifiers where available.
    - ``licences``: the distinct licences, sorted.
    - ``unmatched_sentences``: the number of licensing sentences that no rule matched, for manual review.
    - ``licence_category``: the category of the most restrictive notice, using the least restrictive option for a
      notice that offers a choice. It is at least ``unknown`` if any notice grants an unrecognised licence. With no
      matches, it is ``unknown`` if there are unmatched sentences and ``none`` otherwise, as for null or empty text.

    All rows are preserved, including duplicates, and empty input gives empty output. Existing columns with these
    names are overwritten.
    """

    def classify_batch(texts: pa.Array) -> list[tuple]:
        results = [([], 0, "none")] * len(texts)
        has_legal_keywords = pc.match_substring_regex(
            texts, known.LEGAL_WORDS, ignore_case=True
        )
        for row_index in pc.indices_nonzero(has_legal_keywords).to_pylist():
            results[row_index] = classify_text(texts[row_index].as_py())
        return list(zip(*results, strict=True))

    matches_field = "licence_matches array<struct<licence: string, rule: string, start: int, end: int, terms: string>>"
    schema = f"{matches_field}, unmatched_sentences int, licence_category string"
    classified_df = with_computed(
        documents, classify_batch, schema, sanitised_text(text)
    )
    return classified_df.withColumn(
        "licences", F.sort_array(F.array_distinct("licence_matches.licence"))
    )


def classify_text(text: str) -> tuple[list[LicenceMatch], int, str]:
    """Return the licence matches, unmatched sentence count and licence category for a single text."""
    sentences = list(extract_legal_sentences(text))
    matches, num_unmatched = apply_rules(sentences)
    expressions = {match.terms for match in matches} | {
        s.terms for s in sentences if s.terms and not s.identifier
    }
    fallback = "unknown" if num_unmatched else "none"
    return (
        matches,
        num_unmatched,
        max(map(category, expressions), key=known.CATEGORIES.index, default=fallback),
    )


def extract_legal_sentences(text: str) -> Iterator[LegalSentence]:
    """Yield known licence sentences and unrecognised sentences about licensing, in text order."""
    start = 0
    for boundary in _SENTENCE_END.finditer(text):
        if _LEGAL.search(text, start, boundary.end()):
            yield from _identify_sentences(
                text, list(_LINE.finditer(text, start, boundary.end()))
            )
        start = boundary.end()


def apply_rules(sentences: list[LegalSentence]) -> tuple[list[LicenceMatch], int]:
    """Return all rule matches in text order and the number of unmatched sentences."""
    sequence: list[LegalSentence | None] = []
    for sentence in sentences:
        if sequence and sentence.start - sequence[-1].end > MAX_GAP:
            sequence.append(None)
        sequence.append(sentence)
    symbols = "".join(
        _SENTENCE_SYMBOLS.get(entry.identifier, "?") if entry else " "
        for entry in sequence
    )
    matches = []
    for rule, pattern in _COMPILED_RULES:
        for match in pattern.finditer(symbols):
            span = sequence[match.start() : match.end()]
            terms = rule.licence or next(entry.terms for entry in span if entry.terms)
            matches += [
                LicenceMatch(name, rule.name, span[0].start, span[-1].end, terms)
                for name in extract_licence_ids(terms)
            ]
        symbols = pattern.sub(lambda match: " " * len(match[0]), symbols)
    return sorted(matches, key=lambda match: (match.start, match.licence)), len(
        symbols.replace(" ", "")
    )


def normalise_line(line: str) -> str:
    """Normalise a line to the form that the sentence patterns expect."""
    line = line.lower()
    for pattern, replacement in _NORMALISATION_RULES:
        line = pattern.sub(replacement, line)
    return line.strip()


def _identify_sentences(text: str, lines: list[re.Match]) -> Iterator[LegalSentence]:
    """Yield the legal sentences in the lines between two sentence boundaries. Each one spans whole lines."""
    normalised_lines = [normalise_line(line[0]) for line in lines]
    multiline_text, line_index, offset, after_unknown = (
        "\n".join(normalised_lines),
        0,
        0,
        False,
    )
    flat_text = multiline_text.replace("\n", " ")
    while line_index < len(lines):
        lines_consumed, first_line, unknown_terms = 1, lines[line_index], ""
        for identifier, pattern in _PATTERNS.items():
            if not (match := pattern.match(multiline_text, offset)):
                continue
            if parsed := _parse_terms(identifier, match, flat_text, first_line[0]):
                terms, end = parsed
                lines_consumed, after_unknown = (
                    multiline_text.count("\n", offset, end) + 1,
                    False,
                )
                last_line = lines[line_index + lines_consumed - 1]
                yield LegalSentence(
                    identifier,
                    first_line.start(),
                    last_line.start() + len(last_line[0].rstrip()),
                    terms,
                )
                break
            if identifier == "grant" and _GRANT_PHRASE.search(
                multiline_text, offset, match.start("names")
            ):
                unknown_terms = (
                    ""
                    if _BACK_REFERENCE.match(flat_text, match.start("names"))
                    else UNKNOWN_LICENCE
                )
        else:
            if unknown_terms or (
                not after_unknown
                and _LICENCE_KEYWORDS.search(normalised_lines[line_index])
            ):
                after_unknown = True
                yield LegalSentence(
                    None, first_line.start(), first_line.end(), unknown_terms
                )
        offset += sum(
            len(line) + 1
            for line in normalised_lines[line_index : line_index + lines_consumed]
        )
        line_index += lines_consumed


def _parse_terms(
    identifier: str, match: re.Match, flat_text: str, first_line: str
) -> tuple[str, int] | None:
    """Return a matched sentence's licence terms and end offset, or None if a required licence name is missing."""
    if identifier == "spdx_tag":
        tag = _SPDX_TAG.search(first_line)
        return (
            (tag[1].rstrip(".:-"), match.start())
            if tag and extract_licence_ids(tag[1])
            else None
        )
    if "names" not in match.re.groupindex:
        return "", match.end()
    return parse_licence_list(
        flat_text,
        match.string,
        match.start("names"),
        identifier == "grant" and bool(match["dual"]),
    )
