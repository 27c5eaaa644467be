"""Candidate PII spans and the weak labelers that vote on them.

Candidate generation deliberately favors recall. Each candidate gets five votes (1 for PII, -1 for
not PII, 0 to abstain): two from patterns, one from gazetteers, and two from the preceding words.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from spendlake.llm.arrays import lengths_to_offsets
from spendlake.llm.gazetteers import (
    CARD_PREFIXES,
    COUNTER_CUES,
    CUES,
    DIALLING_CODES,
    GIVEN_NAMES,
    IBAN_COUNTRIES,
    NON_PERSONAL_IP_PREFIXES,
    KEY_PREFIXES,
    STREET_TYPES,
    SURNAMES,
    TOP_LEVEL_DOMAINS,
)

LABELERS = ("usual_form", "validity", "gazetteer", "cue", "counter_cue")

_CONTEXT_CHARS, _CONTEXT_WORDS = 40, 3
_WORD = regex.compile(r"\p{L}+")
_NOT_DIGIT = regex.compile(r"[^0-9]+")
_DATE = regex.compile(
    r"(?:19|20)[0-9]{2}[-.][0-9]{1,2}[-.]|[0-9]{1,2}[-.][0-9]{1,2}[-.](?:19|20)"
)


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A candidate span with its text, votes (in `LABELERS` order) and context words."""

    span: Span
    value: str
    votes: tuple[int, ...]
    before: list[str]
    after: list[str]


class _Rule(NamedTuple):
    """Accepts `pattern` matches that pass `valid`. `hint` is a cheap regex to prefilter lines."""

    hint: str
    pattern: str
    valid: Callable[[str], bool]


class _Proposer(NamedTuple):
    hint: str
    pattern: str
    usual_form: str
    validity: Callable[[str], int]
    gazetteer: Callable[[str], int]


def _digits(value: str) -> str:
    return _NOT_DIGIT.sub("", value)


def _passes_luhn(value: str, min_digits: int) -> bool:
    digits = _digits(value)
    doubled = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        min_digits <= len(digits) <= 19
        and sum(sum(divmod(n, 10)) for n in doubled) % 10 == 0
    )


def _has_valid_octets(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_mod_97(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _entropy(value: str) -> float:
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values())


def _vote_for_or_against(is_pii: bool) -> int:
    return 1 if is_pii else -1


def _abstain_or_reject(is_plausible: bool) -> int:
    return 0 if is_plausible else -1


def _vote_on_name(value: str) -> int:
    words = _WORD.findall(value.lower())
    return 1 if words[0] in GIVEN_NAMES or words[-1] in SURNAMES else 0


# Spans that are always reported. (*SKIP) skips the rest of a run when the match fails at its start,
# which keeps matching linear-time without changing the results.
_CERTAIN_RULES = {
    "email": _Rule(
        "@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+", bool
    ),
    "ip": _Rule(r"[0-9]\.[0-9]", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _has_valid_octets),
    "card": _Rule(
        "[0-9]", r"[0-9](?:[ -]?[0-9])++", lambda value: _passes_luhn(value, 16)
    ),
    "phone": _Rule(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_digits(value)) <= 15,
    ),
}

_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_IPV4 = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_IPV6 = r"(?:[0-9a-f]{1,4}::?){3,7}[0-9a-f]{1,4}"
_PROPOSERS = {
    "email": _Proposer(
        r"(?i)@|[\[( ]dot[\]) ]|[\[(]at[\])]",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+)+",
        r"(?i).*(?:\w@\w|[\[(]at[\])]).*",
        lambda value: _abstain_or_reject(value[-2:].isalpha()),
        lambda value: _vote_for_or_against(
            regex.split(r"\W", value.lower())[-1] in TOP_LEVEL_DOMAINS
        ),
    ),
    "ip": _Proposer(
        r"[0-9]\.[0-9]|:[0-9A-Fa-f]*:",
        rf"(?i)(?<![\w.:])(?:{_IPV4}|{_IPV6})\b",
        r"[0-9.]+|.*::.*|(?:\w+:){7}\w+",
        lambda value: _abstain_or_reject(":" in value or _has_valid_octets(value)),
        lambda value: _abstain_or_reject(
            not value.startswith(NON_PERSONAL_IP_PREFIXES)
        ),
    ),
    "card": _Proposer(
        "[0-9]",
        r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}\b",
        r"[0-9]{4}(?:[ -][0-9]{4,6}){2,3}",
        lambda value: _vote_for_or_against(_passes_luhn(value, 13)),
        lambda value: _vote_for_or_against(value.startswith(CARD_PREFIXES)),
    ),
    "phone": _Proposer(
        "[0-9]",
        r"(?<![\w.+-])\+?\(?[0-9][ ().0-9-]{5,22}[0-9]\b",
        r"\+.*|\([0-9]{2,5}\) ?[0-9].*|(?:1[ .-])?[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}",
        lambda value: _abstain_or_reject(
            7 <= len(_digits(value)) <= 15 and not _DATE.match(value)
        ),
        lambda value: int(value.startswith(DIALLING_CODES)),
    ),
    "national_id": _Proposer(
        "[0-9]",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        r"[0-9]+-[0-9]+-[0-9]+",
        lambda value: _abstain_or_reject(not value.startswith(("000", "666", "9"))),
        lambda value: 0,
    ),
    "iban": _Proposer(
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        r"(?:\w{4} )+\w+",
        lambda value: _vote_for_or_against(_passes_mod_97(value)),
        lambda value: _vote_for_or_against(value[:2] in IBAN_COUNTRIES),
    ),
    "secret": _Proposer(
        "[0-9]",
        r"(?a)(?<![\w-])(?=[\w-]*?[0-9])(?=[\w-]*?[A-Za-z])[\w-]{16,}+",
        r"(?=.*[a-z])(?=.*[A-Z])\w{32,}",
        lambda value: _abstain_or_reject(_entropy(value) >= 3),
        lambda value: int(value.startswith(KEY_PREFIXES)),
    ),
    "name": _Proposer(
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        r"\b(?=(?P<value>\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++)\b)",
        r"(?!)",
        lambda value: _abstain_or_reject(len(value) <= 40),
        _vote_on_name,
    ),
    "address": _Proposer(
        "[0-9]",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}\b",
        r"(?!)",
        lambda value: _abstain_or_reject(not value.startswith("0")),
        lambda value: _vote_for_or_against(
            not STREET_TYPES.isdisjoint(value.lower().split()[2:])
        ),
    ),
}

CERTAIN_KINDS = tuple(_CERTAIN_RULES)
KINDS = tuple(_PROPOSERS)


def find_certain_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield (text index, span) for each span confirmed by strict patterns and checksums."""
    for kind, text_idx, _, match in _iter_matches(texts, _CERTAIN_RULES):
        if _CERTAIN_RULES[kind].valid(match[0]):
            yield text_idx, Span(kind, *match.span())


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Yield (text index, candidate) for each candidate span, including its labeler votes."""
    format_patterns = {
        kind: regex.compile(_PROPOSERS[kind].usual_form) for kind in KINDS
    }
    for kind, text_idx, text, match in _iter_matches(texts, _PROPOSERS):
        start, end = match.span(match.re.groupindex.get("value", 0))
        value = text[start:end]
        before = _WORD.findall(text[max(0, start - _CONTEXT_CHARS) : start].lower())
        before = before[-_CONTEXT_WORDS:]
        after = _WORD.findall(text[end : end + _CONTEXT_CHARS])
        votes = (
            int(format_patterns[kind].fullmatch(value) is not None),
            _PROPOSERS[kind].validity(value),
            _PROPOSERS[kind].gazetteer(value),
            int(not CUES[kind].isdisjoint(before)),
            _abstain_or_reject(COUNTER_CUES.isdisjoint(before)),
        )
        yield text_idx, Candidate(
            Span(kind, start, end), value, votes, before, after[:1]
        )


def _iter_matches(
    texts: pa.Array, matchers: dict[str, _Rule | _Proposer]
) -> Iterator[tuple[str, int, str, "regex.Match"]]:
    """Yield (kind, text index, text, match) for each pattern match.

    Spans never contain a newline, so only lines that match the `hint` prefilter are searched.
    """
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    text_ids = split.value_parent_indices().to_numpy()
    offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    text_starts = offsets[split.offsets.to_numpy()[text_ids]]
    bounds = np.column_stack(
        [text_ids, offsets[:-1] - text_starts, offsets[1:] - text_starts - 1]
    )

    find_lines = cache(
        lambda hint: bounds[np.array(pc.match_substring_regex(lines, hint))].tolist()
    )
    get_text = cache(lambda text_idx: texts[text_idx].as_py())
    for kind, matcher in matchers.items():
        pattern = regex.compile(matcher.pattern)
        for text_idx, start, end in find_lines(matcher.hint):
            for match in pattern.finditer(get_text(text_idx), start, end):
                yield kind, text_idx, get_text(text_idx), match
