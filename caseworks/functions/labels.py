"""Label expressions: value maps, channel rules and ordered category rules."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six reported contact channels.
CHANNEL_APP = "App (PocketGov)"
CHANNEL_PHONE = "Phone"
CHANNEL_WEB = "Web & Chat"
CHANNEL_COUNCIL = "Council Office"
CHANNEL_EMAIL = "Email"
CHANNEL_OTHER = "Other"

# Intake sources that count as web and chat channels.
WEB_SOURCES = ["Chat", "Citibot", "Request Form"]

STATUS_GROUPS = ["answered", "transferred", "out_of_jurisdiction", "resolved", "invalid", "open"]
FIELD_STATUS_GROUPS = ["answered", "resolved", "open"]
OTHER_CATEGORY = "Other"
BLANK_TYPE = "(blank)"
UNASSIGNED_AGENCY = "Unassigned"


def map_literal(mapping: Mapping[str, str]) -> Column:
    """A literal map column from a small Python dict (empty dict gives an empty map)."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    items = []
    for key, value in sorted(mapping.items()):
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def lookup(col: Column, mapping: Mapping[str, str]) -> Column:
    """Value of ``col`` in ``mapping``; null when absent or ``col`` is null."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.when(col.isNotNull(), F.element_at(map_literal(mapping), col))


def rename(col: Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches by their mapped value; other values unchanged."""
    return F.coalesce(lookup(col, mapping), col)


def status_group(case_status: Column, groups: Mapping[str, str]) -> Column:
    """Group of a cleaned, renamed status; unknown or null gives 'open'."""
    return F.coalesce(lookup(case_status, groups), F.lit("open"))


def channel(case_source: Column) -> Column:
    """Map the cleaned intake source to one of six channels (first rule wins)."""
    src = F.coalesce(case_source, F.lit(""))
    return (F.when(src == "PocketGov", CHANNEL_APP)
            .when(src == "Phone", CHANNEL_PHONE)
            .when(src.isin(WEB_SOURCES) | src.contains("Online") | src.contains("Web"), CHANNEL_WEB)
            .when(src.startswith("City Council"), CHANNEL_COUNCIL)
            .when(src.startswith("Email"), CHANNEL_EMAIL)
            .otherwise(CHANNEL_OTHER))


def matches(text: Column, pattern: str) -> Column:
    """Whether a regular expression is found in ``text``.

    Most rules list plain words. Looking for those as they are is much cheaper, and
    where a word must begin or end, only texts that contain it need the expression.
    """
    if re.search(r"[()\[\]{}]|\\[^b]", pattern):
        return text.rlike(pattern)

    def found(choice: str) -> Column:
        word = re.sub(r"^(\^|\\b)|(\$|\\b)$", "", choice)
        if not re.fullmatch("[A-Za-z0-9 ]+", word):
            return text.rlike(choice)
        return text.contains(word) if word == choice else text.contains(word) & text.rlike(choice)

    return reduce(Column.__or__, [found(choice) for choice in pattern.split("|")])


def rule_category(request_type: Column, rules: Sequence[tuple[int, str, str]]) -> Column:
    """Category of the first rule (lowest priority number) whose regex matches.

    Patterns are searched anywhere in the lower-cased type. Null when no rule
    matches. The rules are a short list read from the rule table, turned into
    one CASE expression that stays inside generated code.
    """
    lowered = F.lower(request_type)
    expr = None
    for _, category, pattern in sorted(rules):
        cond = matches(lowered, pattern)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return F.lit(None).cast("string") if expr is None else expr


def request_category(request_type: Column, agency: Column,
                     rules: Sequence[tuple[int, str, str]],
                     fallback: Mapping[str, str]) -> Column:
    """Rule category, else the agency's fallback category, else 'Other'."""
    return F.coalesce(rule_category(request_type, rules), lookup(agency, fallback),
                      F.lit(OTHER_CATEGORY))
