"""Quoting helpers for SQL expressions, which wide projections use instead of Column objects."""

# Spark substitutes ${...} variables even inside quotes, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"
