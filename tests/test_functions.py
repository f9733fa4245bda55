from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from mailmill.functions import addresses, dates, paths, text
from mailmill.functions.hashing import split_bucket
from tests import support
from tests.support import evaluate

few_examples = settings(max_examples=10, deadline=None, database=None)


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


DATES = {
    "Mon, 14 May 2001 16:39:00 -0700 (PDT)": utc(2001, 5, 14, 23, 39),
    "4 May 2001 6:39 +0530": utc(2001, 5, 4, 1, 9),
    "4 may 2001 06:39:05 -0030": utc(2001, 5, 4, 7, 9, 5),
    "Tue,  1 Jan 2002\t00:00:00 +0000 (a (nested) comment)": utc(2002, 1, 1),
    "14 May 2001 16:39:00 PST": utc(2001, 5, 15, 0, 39),
    "14 Jan 2001 16:39:00 EDT": utc(2001, 1, 14, 20, 39),
    "14 May 2001 16:39:00 UT": utc(2001, 5, 14, 16, 39),
    "13 Mar 2022 02:30:00": utc(2022, 3, 13, 2, 30),
    "14 May 99 16:39:00 -0700": utc(1999, 5, 14, 23, 39),
    "14 May 49 16:39 GMT": utc(2049, 5, 14, 16, 39),
    "14 May 50 16:39 GMT": utc(1950, 5, 14, 16, 39),
    "1 Jan 0001 10:00:00 -0800": utc(2001, 1, 1, 18),
    "29 Feb 00 10:00": utc(2000, 2, 29, 10),
    "2001-05-14T16:39:00Z": utc(2001, 5, 14, 16, 39),
    "2001-05-14T16:39:00-03:30": utc(2001, 5, 14, 20, 9),
    "2001-05-14T16:39:00+0100": utc(2001, 5, 14, 15, 39),
    "2001-05-14T16:39:00": utc(2001, 5, 14, 16, 39),
    **dict.fromkeys(
        [
            None,
            "",
            "junk",
            "16:39",
            "31 Feb 2001 10:00",
            "1 Mai 2001 10:00",
            "1 May 2001 25:00",
        ]
    ),
    **dict.fromkeys(
        [
            "1 May 2001 10:00 CET",
            "1 May 2001 10:00 +0090",
            "2001-05-14",
            "2001-13-14T16:39:00",
        ]
    ),
    **dict.fromkeys(
        ["1|2|3", "1 May 2001 10:00 +0000 more", "1 May 2001 10:61", "0 May 2001 10:00"]
    ),
}


def test_parse_date_returns_timestamp_or_null(spark):
    assert dict(zip(DATES, evaluate(spark, dates.parse_date, list(DATES)))) == DATES


def test_calendar_periods_are_in_utc(spark):
    timestamps = [
        utc(2022, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        None,
    ]
    assert evaluate(spark, dates.utc_date, timestamps, "timestamp") == [
        date(2022, 3, 1),
        date(1969, 12, 31),
        None,
    ]
    assert evaluate(spark, dates.utc_month, timestamps, "timestamp") == [
        "2022-03",
        "1969-12",
        "unknown",
    ]


def test_clean_body_supports_ascii_and_unicode_modes(spark):
    raw = [" Café: a_b, $5!\nПривет", "", None]
    assert evaluate(spark, text.clean_body, raw) == [" Caf a_b 5 ", "", None]
    assert evaluate(spark, lambda c: text.clean_body(c, unicode=True), raw) == [
        " Café a_b 5 Привет",
        "",
        None,
    ]
    assert evaluate(
        spark, text.count_non_ascii_letters, [*raw, "e\u0301 \U0001d400"]
    ) == [7, 0, None, 1]


@few_examples
@given(
    st.lists(
        st.text(st.sampled_from("aZ_9 \n-İKßéΣ😀") | st.characters(codec="utf-8")),
        min_size=20,
    )
)
def test_cleaning_preserves_tokens(spark, texts):
    expected = [support.tokens(value) for value in texts]
    assert evaluate(spark, text.tokens, texts) == expected
    assert (
        evaluate(
            spark, lambda c: text.tokens(text.clean_body(text.clean_body(c))), texts
        )
        == expected
    )


def test_natural_words_supports_unicode_scripts(spark):
    assert evaluate(spark, text.natural_words, ["Über 9 cafés, ПРИВЕТ ab日本"]) == [
        ["über", "cafés", "привет", "ab", "日", "本"]
    ]


def test_base_subject_strips_prefixes_and_normalizes_case_and_whitespace(spark):
    subjects = [" RE:Fwd: fw:\tThe  PLAN \n", "Re:", "ÉTÉ re: x", None]
    assert evaluate(spark, text.base_subject, subjects) == [
        "the plan",
        "",
        "ÉtÉ re: x",
        None,
    ]
    assert evaluate(spark, text.is_reply, subjects) == [True, True, False, None]


def test_split_recipients_supports_default_and_quote_aware_modes(spark):
    headers = ["a, \tb,", "", None, '"Doe, Jo" <jo@x.example>, k', 'a,"b, c']
    assert evaluate(spark, addresses.split_recipients, headers) == [
        ["a", "b", ""],
        [""],
        None,
        ['"Doe', 'Jo" <jo@x.example>', "k"],
        ["a", '"b', "c"],
    ]
    assert evaluate(
        spark, lambda c: addresses.split_recipients(c, quote_aware=True), headers
    ) == [
        ["a", "b", ""],
        [""],
        None,
        ['"Doe, Jo" <jo@x.example>', "k"],
        ["a", '"b, c'],
    ]


@few_examples
@given(st.lists(st.text("aB.@+ <é_"), min_size=50))
def test_address_of_returns_first_match(spark, values):
    assert evaluate(spark, addresses.address_of, values) == [
        support.address(value) for value in values
    ]


def test_long_values_parse_in_linear_time_without_stack_overflow(spark):
    assert evaluate(spark, addresses.address_of, ["a" * 1_000_000]) == [None]
    [entries] = evaluate(
        spark,
        lambda c: addresses.split_recipients(c, quote_aware=True),
        ['"a,"b' * 50_000 + ",c"],
    )
    assert len(entries) == 2


def test_paths_split_into_mailbox_and_folder(spark):
    filepaths = ["a/_b/c/1.", "a/_1", ".x", None]
    assert evaluate(spark, paths.is_hidden, filepaths) == [False, True, True, None]
    assert evaluate(spark, paths.mailbox_of, filepaths) == ["a", "a", None, None]
    assert evaluate(spark, paths.folder_of, filepaths) == ["_b/c", "", "", ""]


def test_split_bucket_depends_only_on_key(spark):
    keys = [f"text é{n}" for n in range(200)]
    assert [bucket >= 80 for bucket in evaluate(spark, split_bucket, keys)] == list(
        map(support.held_out, keys)
    )
