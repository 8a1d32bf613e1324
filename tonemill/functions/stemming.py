"""Porter stemmer (1980), with the revised rule for a final y that leaves "money" unchanged."""

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

_STEM_CACHE_SIZE = 500_000

# Suffix rules for steps 2, 3 and 4, in the same order as the paper.
_STEP2_SUFFIXES = """ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent eli:e ousli:ous
    ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous aliti:al iviti:ive biliti:ble"""
_STEP3_SUFFIXES = "icate:ic ative alize:al iciti:ic ical:ic ful ness"
_STEP4_SUFFIXES = (
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)


def _build_suffix_step(
    rules: str, min_measure: int
) -> tuple[tuple[str, ...], dict[str, str], int]:
    replacements = dict(rule.partition(":")[::2] for rule in rules.split())
    return tuple(sorted(replacements, key=len, reverse=True)), replacements, min_measure


_SUFFIX_STEPS = (
    _build_suffix_step(_STEP2_SUFFIXES, 1),
    _build_suffix_step(_STEP3_SUFFIXES, 1),
    _build_suffix_step(_STEP4_SUFFIXES, 2),
)
_PLURAL_PATTERN = re.compile(r"(?:(?<=ss)es|(?<=i)es|(?<!s)s)\Z")


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to ``v`` and any other character to ``c``. A y after a consonant counts as a vowel."""
    pattern = ["v"]
    for letter in word:
        pattern.append(
            "v" if letter in "aeiou" or (letter == "y" and pattern[-1] == "c") else "c"
        )
    return "".join(pattern[1:])


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short_syllable(word: str) -> bool:
    pattern = _consonant_vowel_pattern(word)
    return (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and word[-1] not in "wxy"
    )


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word[:-2] if word.endswith("ed") else word[:-3]
    pattern = _consonant_vowel_pattern(base)
    if "v" not in pattern:
        return word
    if base[-2:] == base[-1] * 2 and pattern[-1] == "c":
        return base if base[-1] in "lsz" else base[:-1]
    return (
        base + "e"
        if base.endswith(("at", "bl", "iz")) or _is_short_syllable(base)
        else base
    )


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of up to two characters are returned unchanged."""
    if len(word) <= 2:
        return word
    if word[-1] == "s":
        word = _PLURAL_PATTERN.sub("", word)
    if word.endswith(("ed", "ing")):
        word = _strip_participle(word)
    if word[-1] == "y" and len(word) > 2 and _consonant_vowel_pattern(word)[-2] == "c":
        word = word[:-1] + "i"
    for suffixes, replacements, min_measure in _SUFFIX_STEPS:
        if word.endswith(suffixes):
            suffix = next(filter(word.endswith, suffixes))
            base = word.removesuffix(suffix)
            if _measure(base) >= min_measure and (suffix != "ion" or base[-1] in "st"):
                word = base + replacements[suffix]
    if word[-1] == "e" and _measure(word[:-1]) and not _is_short_syllable(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _stem_batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cached_stem = lru_cache(_STEM_CACHE_SIZE)(stem)
    for batch in texts:
        words = pc.split_pattern(batch.cast(pa.string()), " ")
        encoded = words.flatten().dictionary_encode()
        stems = pa.array(
            map(cached_stem, encoded.dictionary.to_numpy(zero_copy_only=False)),
            pa.string(),
        )
        stemmed = pa.ListArray.from_arrays(
            words.offsets, stems.take(encoded.indices), mask=words.is_null()
        )
        yield pc.binary_join(stemmed, " ")


def stem_words(text: Column | str) -> Column:
    """Stem each word of a lowercase, space-separated text. Stems are cached per task."""
    return arrow_udf(_stem_batches, StringType())(text)
