"""SQL expressions for spreadsheet cell references in A1 notation, such as ``AB23``."""

_MAX_COLUMN_LETTERS = 5

COLUMN_LETTERS_PATTERN = f"[A-Z]{{1,{_MAX_COLUMN_LETTERS}}}"
ROW_NUMBER_PATTERN = "[1-9][0-9]{0,17}"


def column_number_sql(letters: str) -> str:
    """Return SQL that converts column letters to a column number: A is 1 and AA is 27."""
    return f"aggregate(split({letters}, ''), 0L, (number, one) -> number * 26 + ascii(one) - 64)"


def column_letters_sql(number: str) -> str:
    """Return SQL that converts a column number to letters; the inverse of ``column_number_sql``."""
    letters = []
    for position in reversed(range(_MAX_COLUMN_LETTERS)):
        min_number = sum(26**power for power in range(position + 1))
        letter = f"char(65 + ({number} - {min_number}) DIV {26**position} % 26)"
        letters.append(f"if({number} >= {min_number}, {letter}, '')")
    return f"concat({', '.join(letters)})"
