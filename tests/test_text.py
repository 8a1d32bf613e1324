import pytest
from pyspark.sql.functions import lit, split, struct

from tonemill.functions import text
from tonemill.functions.stemming import stem, stem_words
from tonemill.functions.tracking import matches_track

STOP_WORDS = "i the and of not what it's".split()


def apply_column_function(spark, function, inputs):
    """Apply a column function to each input string and return a dict of input to result."""
    df = spark.createDataFrame([(value,) for value in inputs], "value string")
    return dict(df.select("value", function("value")).collect())


def test_stream_and_eval_text_cleaners(spark):
    # The addresses and the mis-decoded ellipsis are synthetic test data.
    cases = {
        "RT @Bob: I LOVE #Spark https://example.com/x": (
            "rt love spark",
            "rt love spark",
        ),
        "it's not good, not good!": ("good good", "good good"),
        "café time": ("caf time", "café time"),
        "mail bob@example.com": ("mail bobAT_USER", "mail bobAT_USER"),
        "see:http://example.com": ("seeURL", "see"),
        "fun XP =3 =30": ("fun 30", "fun xp 3 30"),
        "helloooo 😀": ("helloooo", "helloooo 😀"),
        "wait‚Ä¶what else": ("wait else", "wait ‚ ä ¶ else"),
        "@bob stays....": ("stays ...", "stays ..."),
        "the and of": ("", ""),
        None: (None, None),
    }

    def apply_both_cleaners(column):
        return struct(
            text.clean_stream_text(column, STOP_WORDS),
            text.clean_eval_text(column, STOP_WORDS),
        )

    assert apply_column_function(spark, apply_both_cleaners, cases) == cases


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.tokenize,
            {
                "Don't pay 3.5 and/or a--b": [
                    "Don't",
                    "pay",
                    "3.5",
                    "and/or",
                    "a",
                    "--",
                    "b",
                ],
                "\x85 ": [],
            },
        ),
        (
            text.tokenize,
            {"é😀": ["e", "́", "😀"], "a/" * 50_000 + "a": ["a/" * 50_000 + "a"]},
        ),
        (
            text.mask_text,
            {"a@b.c": "aAT_USER", "#a#b # @ www.": "a#b # @ www.", "ΟΔΟΣ İ": "οδος i̇"},
        ),
        (
            text.hashtags,
            {"#a#b ##C x#d (#é_1)": ["a", "c", "é_1"], "𝒜#no 😀#yes": ["yes"]},
        ),
        (text.strip_emoji, {"a😀漢🤖": "a🤖"}),
        (text.blank_non_ascii, {"aé😀b": "a b"}),
        (stem_words, {"offers , attached": "offer , attach", "": "", None: None}),
    ],
)
def test_column_functions(spark, function, cases):
    assert apply_column_function(spark, function, cases) == cases


def test_stop_words_support_special_characters(spark):
    special_words = ["it's", "a\\", "${x}", "é"]
    line = " ".join([*special_words, "kept", "kept"])
    remaining = apply_column_function(
        spark,
        lambda column: text.drop_stopwords(split(column, " "), special_words),
        [line],
    )
    assert remaining == {line: ["kept", "kept"]}
    assert apply_column_function(
        spark, lambda column: text.drop_stopwords(split(column, " "), []), ["a b"]
    ) == {"a b": ["a", "b"]}


def test_track_expressions(spark):
    cases = {
        "Data is BIG": True,
        "@spark!": True,
        "sparkle big": False,
        "cafe": False,
        "CAFÉ": True,
        "": False,
    }
    assert (
        apply_column_function(
            spark,
            lambda column: matches_track(column, lit("#Spark, big data,, !,café")),
            cases,
        )
        == cases
    )


STEMS = """
    caresses:caress ponies:poni cats:cat feed:feed agreed:agre bled:bled motoring:motor sing:sing conflated:conflat
    sized:size hopping:hop falling:fall filing:file happy:happi sky:ski money:money relational:relat rational:ration
    generalizations:gener oscillators:oscil adoption:adopt pension:pension controll:control cease:ceas rate:rate is:is
    investment:invest available:avail opportunity:opportun chance:chanc free:free ies:i"""


@pytest.mark.parametrize("case", STEMS.split())
def test_stems(case):
    word, expected = case.split(":")
    assert stem(word) == expected


def test_lowercase_is_locale_independent(spark):
    locale_classes = [
        getattr(spark._jvm, name)
        for name in ("java.util.Locale", "com.ibm.icu.util.ULocale")
    ]
    original_defaults = [locale_class.getDefault() for locale_class in locale_classes]
    try:
        for locale_class in locale_classes:
            locale_class.setDefault(locale_class("tr"))
        assert apply_column_function(spark, text.lowercase, ["I LIKE IT café"]) == {
            "I LIKE IT café": "i like it café"
        }
    finally:
        for locale_class, default in zip(locale_classes, original_defaults):
            locale_class.setDefault(default)
