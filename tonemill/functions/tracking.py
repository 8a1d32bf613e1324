"""Keyword matching with track expressions: comma-separated phrases are ORed, and the words of a phrase are ANDed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    exists,
    forall,
    size,
    split,
    transform,
)

from tonemill.functions.text import lowercase, extract_alphanumeric_tokens


def extract_track_words(text: Column | str) -> Column:
    """Extract the words used for track matching, ignoring case and any leading ``#`` or ``@``."""
    return extract_alphanumeric_tokens(lowercase(text))


def parse_track_phrases(track: Column | str) -> Column:
    """Parse a track expression into one array of words per phrase, dropping phrases with no words."""
    phrases = transform(split(track, ","), lambda phrase: extract_track_words(phrase))
    return F.filter(phrases, lambda phrase: size(phrase) > 0)


def _contains_phrase(words: Column | str, phrase: Column | str) -> Column:
    return forall(phrase, lambda word: array_contains(words, word))


def matches_track(text: Column | str, track: Column | str) -> Column:
    """Return whether ``text`` matches at least one phrase of ``track``."""
    # The outer single-element array binds the words to a lambda variable so that they are extracted only once.
    return exists(
        array(extract_track_words(text)),
        lambda words: exists(
            parse_track_phrases(track), lambda phrase: _contains_phrase(words, phrase)
        ),
    )
