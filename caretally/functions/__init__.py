"""Column expressions: typing rules, calendar keys and text keys."""

from caretally.functions import casts, periods, text

__all__ = ["casts", "periods", "text"]
