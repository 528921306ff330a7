"""Parse the licence names in a sentence and classify their combined restrictiveness.

Terms are SPDX expressions: ``MIT OR GPL-2.0-only`` allows either licence, while ``MIT AND CC-BY-NC-4.0`` requires both.
"""

import re

from valuelink.llm import licence_rules as known

# Placeholder identifier for a granted licence whose name the rules do not recognise.
UNKNOWN_LICENCE = "LicenseRef-unknown"

_VERSION = r"\d(?:\.\d)?"
_LICENCE_NAME = re.compile(
    rf"(?:either (?:of )?)?(?:v (?P<early_version>{_VERSION}) of )?(?:the |an? )?"
    rf"(?:{'|'.join(f'(?P<family{index}>{name})' for index, name in enumerate(known.LICENCE_NAME_PATTERNS.values()))})"
    r"(?: licenses?)?(?: as published by the free software foundation)?(?: either)?"
    rf"(?: (?:v )?(?P<version>{_VERSION})\b(?! clause))?(?: of the license)?"
    r"(?P<later>\+| or (?:at your option )?(?:any )?(?:later|newer)(?: v)?)?"
    r"(?: (?:only|international|unported|universal|generic))?(?: (?:public )?licenses?)?(?: the license)?(?= |\Z)"
)
# Normalisation strips commas, so consecutive names may have no conjunction between them.
_CONNECTIVE = re.compile(r" (?:(and or|or|and) (?:at your option )?(?:under )?)?")
_OTHER_LICENCE = re.compile(
    r"(?:the|an?|our) (?:(?!(?:of|in|for|this|that|the|full) )\S+ ){1,5}?license(?= |\Z)"
)
_TOKEN = re.compile(r"\bWITH +[\w.+-]+|([()]|\w[\w.:-]*[\w+]|\w)", re.IGNORECASE)
_SYNTAX_TOKENS = ("AND", "OR", "(", ")")


def parse_licence_list(
    flat_text: str, multiline_text: str, start: int, is_dual: bool = False
) -> tuple[str, int] | None:
    """Parse the licence list at ``start`` in a normalised sentence and return its SPDX expression and end offset.

    ``multiline_text`` is the sentence with its line breaks, and ``flat_text`` has them replaced by spaces. Licences
    are joined with ``OR`` if every conjunction offers a choice or the sentence declares dual licensing.
    """
    ids = []
    connectives = set()
    end = start
    name_match = _LICENCE_NAME.match(flat_text, start)
    while name_match:
        ids.append(_to_spdx_id(name_match))
        end = name_match.end()
        separator = _CONNECTIVE.match(flat_text, name_match.end())
        name_match = separator and _LICENCE_NAME.match(flat_text, separator.end())
        if separator and separator[1]:
            if not name_match and (
                unknown_match := _OTHER_LICENCE.match(flat_text, separator.end())
            ):
                ids.append(UNKNOWN_LICENCE)
                end = unknown_match.end()
            if name_match or end > separator.end():
                connectives.add(separator[1])
        elif (
            name_match
            and multiline_text[end] == "\n"
            and not _continues_list(flat_text, name_match.end())
        ):
            break
    # Deduplicate, preferring versioned IDs: a name is often followed by its abbreviation, and only one has the version.
    unique_ids = dict.fromkeys(ids)
    ids = [
        name
        for name in unique_ids
        if not any(re.match(rf"{re.escape(name)}-\d", other) for other in unique_ids)
    ]
    is_choice = is_dual or (connectives and "and" not in connectives)
    return ((" OR " if is_choice else " AND ").join(ids), end) if ids else None


def extract_licence_ids(expression: str) -> list[str]:
    """Return the licence identifiers in an SPDX expression, excluding ``WITH`` exceptions."""
    return [
        token
        for token in _TOKEN.findall(expression)
        if token and token.upper() not in _SYNTAX_TOKENS
    ]


def category(expression: str) -> str:
    """Return the category of the least restrictive option in an expression. ``AND`` takes precedence over ``OR``.

    Any unrecognised identifier makes the result at least ``unknown``, even if it is only one alternative. Unbalanced
    parentheses are treated as extending to the end or from the start of the expression.
    """
    unknown_strictness = known.CATEGORIES.index("unknown")
    # One stack entry per open parenthesis, holding the strictness of each alternative parsed so far.
    stack, lower_bound = [[None]], 0

    def apply_and(strictness: int | None) -> None:
        if strictness is not None:
            stack[-1][-1] = max(stack[-1][-1] or 0, strictness)

    def close_group() -> None:
        min_strictness = min(
            (option for option in stack.pop() if option is not None), default=None
        )
        stack.extend([] if stack else [[None]])
        apply_and(min_strictness)

    for token in filter(None, _TOKEN.findall(expression)):
        if token == "(":
            stack.append([None])
        elif token == ")":
            close_group()
        elif token.upper() == "OR":
            stack[-1].append(None)
        elif token.upper() != "AND":
            apply_and(strictness := _strictness(token))
            lower_bound = (
                unknown_strictness if strictness == unknown_strictness else lower_bound
            )
    for _ in range(len(stack)):
        close_group()
    return known.CATEGORIES[max(stack[0][0] or 0, lower_bound)]


def _continues_list(flat_text: str, name_end: int) -> bool:
    """Check whether a name at the start of a line continues a licence list rather than beginning a new statement."""
    separator = _CONNECTIVE.match(flat_text, name_end)
    return not separator or bool(_LICENCE_NAME.match(flat_text, separator.end()))


def _to_spdx_id(match: re.Match) -> str:
    family_groups = (
        (family, match[f"family{index}"])
        for index, family in enumerate(known.LICENCE_NAME_PATTERNS)
    )
    family, matched_name = next(pair for pair in family_groups if pair[1])
    parts = [family]
    if family == "CC-BY":
        parts += [
            term
            for term, pattern in known.CREATIVE_COMMONS_TERMS.items()
            if re.search(pattern, matched_name)
        ]
    if (
        version := match["version"] or match["early_version"]
    ) and not family.startswith(("BSD", "MIT", "ISC")):
        parts.append(f"{float(version):.1f}")
        if family.endswith(("GPL", "GFDL")):
            parts.append("or-later" if match["later"] else "only")
    return "-".join(parts)


def _strictness(licence: str) -> int:
    matches = (
        name
        for prefix, name in known.CATEGORY_PATTERNS
        if re.match(rf"(?i)(?:{prefix})(?:v?\d|\b)", licence)
    )
    return known.CATEGORIES.index(next(matches, "unknown"))
