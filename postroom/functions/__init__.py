"""Column expressions shared by the operators."""

from postroom.functions.calendar import day_of, month_of, seconds_between, weekday_of
from postroom.functions.text import is_blank, normalized_form, only_digits, strip_space
from postroom.functions.xmlcheck import has_doctype, xml_header, xml_well_formed

__all__ = [
    "day_of",
    "month_of",
    "seconds_between",
    "weekday_of",
    "is_blank",
    "normalized_form",
    "only_digits",
    "strip_space",
    "has_doctype",
    "xml_header",
    "xml_well_formed",
]
