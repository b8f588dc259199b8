"""String functions for sensor ids and other text.

Hashes and lengths use UTF-16 code units, so they match what JVM services compute for the same id.
"""

import re
from collections.abc import Iterator

from gaugeline.functions.literals import sql_string
from gaugeline.functions.user import SqlScalarFunction, SqlTableFunction, TableFunction


class ScaledHash(SqlScalarFunction):
    """Computes Java's ``String.hashCode`` times ``factor``, truncated and clamped to a 32-bit integer."""

    result_type = "int"

    def __init__(self, factor: float):
        self.factor = float(factor)

    def sql(self, text: str) -> str:
        # A code point above U+FFFF is hashed as a surrogate pair (high from 0xD800, low from 0xDC00).
        return f"""
            aggregate(
                split({text}, ''),
                0L,
                (code, letter) -> 4294967295 & if(
                    octet_length(letter) < 4,
                    31 * code + ascii(letter),
                    31 * (31 * code + 55296 + (ascii(letter) - 65536) div 1024) + 56320 + ascii(letter) % 1024),
                code -> cast(greatest(-2147483648D, least(2147483647D,
                    if(code < 2147483648, code, code - 4294967296) * {self.factor!r}D)) AS int))
        """


class SplitWords(SqlTableFunction):
    """Splits text on the regular expression ``separator`` and returns each word with its length.

    Leading and interior empty words are kept; trailing ones are dropped. An empty string yields one empty word.
    """

    result_schema = "word string, length int"

    def __init__(self, separator: str):
        self.separator = separator

    def sql(self, text: str) -> str:
        return f"""
            transform({self._words(text)}, piece -> named_struct(
                'word', piece,
                'length', if(
                    length(piece) = octet_length(piece),
                    octet_length(piece),
                    int(octet_length(encode(piece, 'UTF-16BE')) div 2))))
        """

    def _words(self, text: str) -> str:
        # The outer transform only binds the split result to a variable, so that it is evaluated once.
        return f"""
            transform(array(split({text}, {sql_string(self.separator)})), pieces -> if(
                element_at(pieces, -1) != '' OR size(pieces) = 1,
                pieces,
                slice(pieces, 1, array_max(transform(pieces, (piece, place) -> if(piece = '', 0, place + 1))))))[0]
        """


class NumberedWords(TableFunction):
    """Like ``SplitWords``, but adds 1-based word positions and splits on a Python regular expression."""

    result_schema = "position int, word string, length int"

    def __init__(self, separator: str):
        self.separator = re.compile(separator)

    def evaluate(self, text: str) -> Iterator[tuple[int, str, int]]:
        words = self.separator.split(text)[:: self.separator.groups + 1]
        while text and words and not words[-1]:
            words.pop()
        for position, word in enumerate(words, start=1):
            yield position, word, (
                len(word) if word.isascii() else len(word.encode("utf-16-le")) // 2
            )
