"""Regex building blocks in Java's dialect, which Spark's regexp functions use.

Java's ``\\s`` and ``\\d`` are ASCII-only and its ``.`` stops at CR, so the rules spell out the
character classes they mean instead.
"""

# Whitespace of the cleaning rules: tab to carriage return, the four information separators
# U+001C-U+001F, next-line U+0085 and every Unicode space separator (Zs).
WS_CLASS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Zs}"
WS = "[" + WS_CLASS + "]"
NON_WS = "[^" + WS_CLASS + "]"
