"""Normalise free text. Each function takes and returns a SQL expression.

Trimming removes spaces only; tabs and newlines are preserved.
"""

# Local part, @, host, a dot and a top-level domain of at least two letters.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

_WORD_CHARACTERS = r"\p{L}\p{Nd}"
_TITLE_CASE_PATTERN = r"(?:[\p{Lu}0-9][\p{Ll}0-9]*+(?:[ -]|\z))++"


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether the entire text, including any trailing newline, matches a regular expression."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def cleaned(text: str) -> str:
    """Trim the text, returning null if it is blank."""
    return f"if(trim({text}) = '', NULL, trim({text}))"


def upper_cased(text: str) -> str:
    """Trim and uppercase the text, returning null if it is blank."""
    return f"upper({cleaned(text)})"


def lower_cased(text: str) -> str:
    """Trim and lowercase the text, returning null if it is blank."""
    return f"lower({cleaned(text)})"


def upper_cased_or_empty(text: str) -> str:
    """Trim and uppercase the text. Unlike `upper_cased`, this preserves empty strings."""
    return f"upper(trim({text}))"


def title_cased(text: str) -> str:
    """The cleaned text with every run of letters and digits capitalised, as in L'Ys-On-Ulve 2nd.

    Spark's `initcap` will not do: it starts a word only after a space. Text that is already in this form,
    as most is, skips the work.
    """
    value = cleaned(text)
    runs = f"regexp_extract_all({value}, r'[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+', 0)"
    capitalised = f"if(run RLIKE r'[{_WORD_CHARACTERS}]', upper(substr(run, 1, 1)) || lower(substr(run, 2)), run)"
    return f"if({matches_pattern(text, _TITLE_CASE_PATTERN)}, {value}, array_join(transform({runs}, run -> {capitalised}), ''))"


def email_address(text: str) -> str:
    """Trim and lowercase an email address, returning null if its format is invalid."""
    return f"if({matches_pattern(f'trim({text})', EMAIL_PATTERN)}, lower(trim({text})), NULL)"


def string_literal(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
