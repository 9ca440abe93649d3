"""Column expressions shared by the jobs: typing, code lists, findings, text."""

from claimwise.functions.codes import clean_tokens, split_exact
from claimwise.functions.flags import join_findings
from claimwise.functions.parsing import parse_iso_date, parse_number, unparseable
from claimwise.functions.text import normalize_text

__all__ = [
    "clean_tokens",
    "join_findings",
    "normalize_text",
    "parse_iso_date",
    "parse_number",
    "split_exact",
    "unparseable",
]
