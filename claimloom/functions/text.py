"""Normalisation of manually entered text."""


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace.

    Spark's ``trim`` removes only plain spaces, but manually entered values can also be padded with
    tabs, line breaks and non-breaking spaces.
    """
    return rf"regexp_extract({text}, r'(?sU)\S(?:.*\S)?', 0)"


def trim_upper(text: str) -> str:
    """Trim and uppercase a string, to normalise names and statuses for display and grouping."""
    return f"upper({trim_whitespace(text)})"


def trim_lower(text: str) -> str:
    """Trim and lowercase a string, to normalise payer spellings for lookups."""
    return f"lower({trim_whitespace(text)})"


def normalize_name(text: str) -> str:
    """Lowercase a person's name and collapse its whitespace; null if the result is empty."""
    return rf"nullif(trim(regexp_replace(lower({text}), r'(?U)\s+', ' ')), '')"


def sorted_string_agg(text: str) -> str:
    """Aggregate a group's non-null strings, sorted and comma-separated; null if there are none."""
    collected = f"collect_list({text})"
    return f"CASE WHEN size({collected}) > 0 THEN array_join(sort_array({collected}), ',') END"
