"""Fragments for the DuckDB statements that state what the jobs return."""

# ASCII white space trimmed from list items and numeric text.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def items(c: str) -> str:
    """Comma-separated text to a list of trimmed non-empty items; null gives []."""
    return (f"coalesce(list_filter(list_transform(string_split({c}, ','), "
            f"lambda x: trim(x, {WS})), lambda x: x <> ''), [])")


def raw_items(c: str) -> str:
    """Like items() but null text stays null."""
    return (f"list_filter(list_transform(string_split({c}, ','), "
            f"lambda x: trim(x, {WS})), lambda x: x <> '')")


def distinct_items(c: str) -> str:
    """items() with repeats removed, keeping first occurrences in order."""
    return f"list_filter({items(c)}, lambda x, i: list_position({items(c)}, x) = i)"


def num(c: str) -> str:
    """Trimmed text as a finite double, else null."""
    cast = f"TRY_CAST(trim({c}, {WS}) AS DOUBLE)"
    return f"(CASE WHEN isfinite({cast}) THEN {cast} END)"
