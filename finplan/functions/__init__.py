"""Column-level helpers: surrogate keys, exact money arithmetic, calendar parts."""

from finplan.functions.keys import NULL_KEY_TEXT, md5_key, surrogate_key
from finplan.functions.money import money, pct, round_money

__all__ = ["NULL_KEY_TEXT", "md5_key", "surrogate_key", "money", "pct", "round_money"]
