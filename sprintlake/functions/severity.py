"""Normalize the three bug severity vocabularies to a single scale."""

from pyspark.sql import Column

from sprintlake.functions.values import recode
from sprintlake.vocabulary import SEVERITIES, SEVERITY_ALIASES

_LABELS = {
    alias: label for label, aliases in SEVERITY_ALIASES.items() for alias in aliases
}
_CODES = {label: code for code, label in enumerate(SEVERITIES, start=1)}


def severity_label(severity: Column | str, unknown: str | None = None) -> Column:
    """Map a raw severity to its canonical label. Values with no exact alias match map to ``unknown``."""
    return recode(severity, _LABELS, unknown)


def severity_code(severity: Column | str, unknown: str | None = None) -> Column:
    """Return the numeric code for :func:`severity_label`, from 1 (fatal) to 5 (suggestion)."""
    codes_by_alias = {alias: _CODES[label] for alias, label in _LABELS.items()}
    return recode(severity, codes_by_alias, _CODES.get(unknown))
