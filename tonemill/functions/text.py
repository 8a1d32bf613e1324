"""Text masking, cleaning and tokenization. All functions run in the JVM and propagate nulls."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    collate,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
)

# Java's \s and \w match only ASCII, so the Unicode classes are defined explicitly.
_WHITESPACE_CHARACTERS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
_WORD_CHARACTERS = r"\p{L}\p{N}_"
_NON_WHITESPACE_PATTERN = rf"[^{_WHITESPACE_CHARACTERS}]+"

# Possessive quantifiers keep the matcher iterative, so a long encoded blob cannot overflow the stack.
_WORD_PATTERN = rf"[{_WORD_CHARACTERS}]++(?:[-'./][{_WORD_CHARACTERS}]++)*+"
_TOKEN_PATTERN = rf"{_WORD_PATTERN}|\.\.\.|--|[^{_WHITESPACE_CHARACTERS}]"
# ASCII-only variant that matches three emoticons as whole tokens and skips single punctuation characters.
_ASCII_TOKEN_PATTERN = (
    r"\w++(?:[-'./]\w++)*+|=(?:p|3|-3)(?!\w)|\.\.\.|--|[\x00-\x08\x0E-\x1B\x7F]"
)

URL_MARKER = "URL"
USER_MARKER = "AT_USER"
#: Noise tokens: the URL and mention placeholders and each ASCII punctuation character.
MARKERS = (URL_MARKER, USER_MARKER, *string.punctuation)
#: Emoticons that remain a single token after lowercasing and colon removal.
EMOTICONS = ("=-3", "=3", "=p", "x-p", "xp")
#: An ellipsis whose UTF-8 bytes were decoded as Mac Roman.
MISDECODED_ELLIPSIS = "‚Ä¶"
#: Code points treated as emoji: faces, pictographs, transport, flags, dingbats and enclosed characters.
EMOJI_RANGES = (
    (0x1F600, 0x1F64F),
    (0x1F300, 0x1F5FF),
    (0x1F680, 0x1F6FF),
    (0x1F1E0, 0x1F1FF),
    (0x2702, 0x27B0),
    (0x24C2, 0x1F251),
)


def _extract_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def lowercase(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Without an explicit collation, Spark would use the JVM's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def mask_urls(text: Column | str) -> Column:
    """Replace each URL, up to the next whitespace, with ``URL``."""
    return regexp_replace(
        text, rf"(?:www\.|https?://){_NON_WHITESPACE_PATTERN}", URL_MARKER
    )


def mask_mentions(text: Column | str) -> Column:
    """Replace each ``@`` and the text after it, up to the next whitespace, with ``AT_USER``."""
    return regexp_replace(text, f"@{_NON_WHITESPACE_PATTERN}", USER_MARKER)


def unwrap_hashtags(text: Column | str) -> Column:
    """Replace ``#tag`` with ``tag``."""
    return regexp_replace(text, f"#({_NON_WHITESPACE_PATTERN})", "$1")


def mask_text(text: Column | str) -> Column:
    """Lowercase a post, mask its URLs and mentions, and strip the ``#`` from its hashtags."""
    return unwrap_hashtags(mask_mentions(mask_urls(lowercase(text))))


def strip_colons(text: Column | str) -> Column:
    """Remove all colons."""
    return replace(text, lit(":"))


def strip_mojibake(text: Column | str) -> Column:
    """Remove all mis-decoded ellipses."""
    return replace(text, lit(MISDECODED_ELLIPSIS))


def strip_emoji(text: Column | str) -> Column:
    """Remove emoji. The last range in ``EMOJI_RANGES`` also covers Chinese, Japanese and Korean characters."""
    ranges = "".join(rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in EMOJI_RANGES)
    return regexp_replace(text, f"[{ranges}]+", "")


def blank_non_ascii(text: Column | str) -> Column:
    """Replace each run of non-ASCII characters with a single space."""
    return regexp_replace(text, r"[^\x00-\x7F]+", " ")


def tokenize(text: Column | str) -> Column:
    """Split text into word and punctuation tokens, in order.

    ``don't``, ``3.5``, ``and/or``, ``...`` and ``--`` are one token each.
    """
    return _extract_all(text, _TOKEN_PATTERN)


def word_tokens(text: Column | str) -> Column:
    """Tokenize like ``tokenize``, but return only the words."""
    return _extract_all(text, _WORD_PATTERN)


def extract_alphanumeric_tokens(text: Column | str, min_length: int = 1) -> Column:
    """Extract maximal runs of letters, numbers and underscores; ``risk-free`` yields two tokens."""
    return _extract_all(text, f"[{_WORD_CHARACTERS}]{{{min_length},}}+")


def hashtags(text: Column | str) -> Column:
    """Extract lowercased hashtags without the ``#``, keeping duplicates. A ``#`` inside a word is ignored."""
    return _extract_all(
        lowercase(text), f"(?:^|[^{_WORD_CHARACTERS}])#([{_WORD_CHARACTERS}]++)", 1
    )


def drop_stopwords(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop tokens that are in ``stop_words`` (case-sensitive), preserving order and duplicates."""
    # Parsing one SQL list is much faster than building a literal per word, and hex literals need no escaping.
    literals = ", ".join(
        f"string(X'{word.encode().hex()}')" for word in sorted(set(stop_words))
    )
    predicate = expr(
        f"token -> token NOT IN ({literals})" if literals else "token -> true"
    )
    return call_function("filter", tokens, predicate)


def drop_markers(tokens: Column | str) -> Column:
    """Drop URL and mention placeholders and single ASCII punctuation characters."""
    return drop_stopwords(tokens, MARKERS)


def drop_emoticons(
    tokens: Column | str, emoticons: Iterable[str] = EMOTICONS
) -> Column:
    """Drop emoticons."""
    return drop_stopwords(tokens, emoticons)


def join_tokens(tokens: Column | str) -> Column:
    """Join tokens with single spaces."""
    return array_join(tokens, " ")


def eval_tokens(text: Column | str) -> Column:
    """Mask and tokenize a post, keeping tokens in any script."""
    return tokenize(mask_text(text))


def stream_tokens(text: Column | str) -> Column:
    """Mask a post, remove its colons and tokenize it. Non-ASCII characters and punctuation act only as delimiters."""
    return _extract_all(strip_colons(mask_text(text)), _ASCII_TOKEN_PATTERN)


def clean_eval_text(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Clean a post for evaluation: mask it and drop stop words and markers."""
    return join_tokens(drop_stopwords(drop_markers(eval_tokens(text)), stop_words))


def clean_stream_text(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Clean a post for the live job: mask it, keep only ASCII, and drop stop words, markers and emoticons."""
    return join_tokens(
        drop_stopwords(drop_emoticons(drop_markers(stream_tokens(text))), stop_words)
    )
