"""Column expressions shared by the operators (all built-in Spark SQL)."""

from spendlens.functions.text import NULL_TOKENS, null_if_token, strip_ws, title_case
from spendlens.functions.parsing import parse_amount, parse_date
from spendlens.functions.numeric import rnd, money
from spendlens.functions.dates import date_feature_columns

__all__ = [
    "NULL_TOKENS",
    "null_if_token",
    "strip_ws",
    "title_case",
    "parse_amount",
    "parse_date",
    "rnd",
    "money",
    "date_feature_columns",
]
