"""Labels derived from a request: client application, model, provider and model family."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
GRADER_SOURCE = "SafeMind"

# Client application rules in order of precedence: (tag substring, case sensitive, source).
SOURCE_RULES = (
    ("Claude-Code", True, "Claude-Code"),
    ("curl", True, "curl"),
    ("python", False, "python-script"),
    ("safemind", False, "SafeMind"),
)

# Reports include all sources except the automated grader by default.
DEFAULT_SOURCES = ("Claude-Code", "curl", "python-script", "unknown")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def or_unknown(text: Column | str) -> Column:
    """Replace nulls and empty strings with 'unknown'."""
    return F.coalesce(null_if_empty(text), F.lit(UNKNOWN))


def or_empty(text: Column | str) -> Column:
    """Replace nulls with an empty string."""
    return F.coalesce(text, F.lit(""))


def _matches_source(tag: Column, source: str) -> Column:
    patterns = [
        re.escape(substring) if case_sensitive else f"(?i:{re.escape(substring)})"
        for substring, case_sensitive, rule_source in SOURCE_RULES
        if rule_source == source
    ]
    return tag.rlike("|".join(patterns))


def _map_tag_to_source(tag: Column) -> Column:
    return F.coalesce(
        *(F.when(_matches_source(tag, source), source) for *_, source in SOURCE_RULES)
    )


def source_app(tags: Column | str) -> Column:
    """Return the client application for the first matching tag, or 'unknown' if none match."""
    matched_sources = F.array_compact(F.transform(tags, _map_tag_to_source))
    return F.coalesce(F.get(matched_sources, 0), F.lit(UNKNOWN))


def strict_source_app(tags: Column | str) -> Column:
    """Like `source_app`, but a grader tag takes precedence regardless of its position."""
    has_grader_tag = F.exists(tags, lambda tag: _matches_source(tag, GRADER_SOURCE))
    return F.when(has_grader_tag, GRADER_SOURCE).otherwise(source_app(tags))


def model_name(model_full: Column | str) -> Column:
    """Strip provider prefixes from the model name."""
    return F.substring_index(model_full, "/", -1)


def model_family(model: Column | str) -> Column:
    """Return the lowercase model name up to the first hyphen."""
    return F.lower(F.substring_index(model, "-", 1))
