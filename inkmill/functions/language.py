"""Detect English and Vietnamese text, and parse view counts in either language."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from inkmill.functions.text import ColumnOrName, as_column, first_match

# Precomposed letters used to detect Vietnamese text.
VIETNAMESE_LETTERS = (
    "ăâêôơưđĂÂÊÔƠƯĐáàảãạấầẩẫậắằẳẵặéèẻẽẹếềểễệíìỉĩịóòỏõọốồổỗộớờởỡợúùủũụứừửữựýỳỷỹỵ"
)

# The most common English words, ordered by frequency.
ENGLISH_WORDS = "the be to of and a in that have i it for not on with he as you do at this but his by from".split()
MIN_ENGLISH_WORDS = 3

# View count patterns: the words for "views", and the suffixes for millions (triệu, M) and thousands (nghìn, K, N).
_VIEW_WORDS = r"lượt[ \xA0]xem|views|view"
_MILLION_SUFFIXES = "tr|m"
_THOUSAND_SUFFIXES = r"ng|k|n(?![\p{L}\p{N}_])"


def title_language(title: ColumnOrName) -> Column:
    """Detect 'vi' or 'en' from a title's characters. Return null for other scripts or non-Vietnamese titles with symbols."""
    title = as_column(title)
    return (
        when(
            _has_non_ascii(title, r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}"),
            None,
        )
        .when(has_vietnamese_letter(title), "vi")
        .when(title.rlike(r"^[a-z\p{IsLatin}\p{N}\p{P}\p{IsWhite_Space}]++\z"), "en")
    )


def _has_non_ascii(text: Column, char_class: str) -> Column:
    """Check for a non-ASCII character in `char_class`. The lookahead skips the expensive class test for ASCII."""
    return text.rlike(rf"(?=[^\x00-\x7F])[{char_class}]")


def has_vietnamese_letter(text: Column) -> Column:
    """Check whether the text contains any of `VIETNAMESE_LETTERS`."""
    return _has_non_ascii(text, VIETNAMESE_LETTERS)


def has_english_words(lower_text: Column) -> Column:
    """Check whether lowercase text contains at least `MIN_ENGLISH_WORDS` common English words, counting repeats."""
    pattern = rf"(?<![a-z'])(?:{'|'.join(ENGLISH_WORDS)})(?![a-z'])"
    return regexp_count(lower_text, lit(pattern)) >= MIN_ENGLISH_WORDS


def declared_language(code: ColumnOrName) -> Column:
    """Normalize a language code such as 'en-GB' to 'en' or 'vi'. Return null for other languages."""
    language = lower(substring_index(code, "-", 1))
    return when(language.isin("en", "vi"), language)


def read_view_count(text: ColumnOrName) -> Column:
    """Parse a view count, returning null if the text contains no number.

    For example, '4.1M views' is 4100000, '1,2 N lượt xem' is 1200 and '12,230 views' is 12230.
    A comma is a decimal separator when a unit follows, and a thousands separator otherwise. The result is exact.
    """
    count_text = regexp_replace(lower(text), _VIEW_WORDS, "")
    multiplier = (
        when(count_text.rlike(_MILLION_SUFFIXES), 1_000_000)
        .when(count_text.rlike(_THOUSAND_SUFFIXES), 1000)
        .otherwise(1)
    )
    number_text = replace(
        regexp_extract(count_text, "[0-9.,]+", 0),
        lit(","),
        when(multiplier > 1, ".").otherwise(""),
    )
    # Truncate to six decimal places so the cast doesn't round up. Further digits can't affect the count.
    number = first_match(number_text, r"^(?=\.?\d)(\d*+(?:\.\d{0,6})?)\d*+$").try_cast(
        "decimal(25, 6)"
    )
    return (number * multiplier).try_cast("bigint")
