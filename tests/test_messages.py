"""Tests for parsing raw mail. The inline messages, including the malformed ones, are synthetic."""

import email
import hashlib
from collections import Counter, defaultdict
from email.message import EmailMessage

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from mailmill.operators import messages
from mailmill.queries import raw_mail
from tests import stdlib_mail
from tests.support import (
    address,
    assert_same_rows,
    make_files_df,
    collect_as_dict,
    message,
    records,
    stored,
    collect_sorted_tuples,
)

FROM = b"From: a@x.example\n"


def multipart(*parts: bytes, boundary: bytes = b"b") -> bytes:
    delimited_parts = b"".join(
        b"--" + boundary + b"\r\n" + part + b"\r\n" for part in parts
    )
    header = b'Content-Type: Multipart/Mixed;\r\n\tBoundary="' + boundary + b'"\r\n\r\n'
    return (
        header
        + b"preamble\r\n"
        + delimited_parts
        + b"--"
        + boundary
        + b"--\r\nepilogue"
    )


HTML = b"Content-Type: text/html\r\n\r\n<p>x</p>"

BODIES = {
    b"Content-Type: text/plain; charset=ISO-8859-1\n\ncaf\xe9": "café",
    b"Content-Transfer-Encoding: BASE64\n\nY2Fm\nw6k": "café",
    b"Content-Transfer-Encoding: base64\n\nY2FmZ": "caf",
    b"Content-Transfer-Encoding: quoted-printable\n\nca=\r\nf=C3=A9 =ZZ": "café =ZZ",
    b"Content-Type: text/plain; charset=x-unknown\n\ncaf\xc3\xa9 \xff": "café �",
    b"Content-Type: text/plain; charset=hex\n\ncaf\xc3\xa9": "café",
    b'Content-Type: text/plain; name="a;charset=koi8-r"; charset=us-ascii\n\n\xe9': "�",
    b"Content-Type: text/plain; charset=unicode_escape\n\n\\ud800": "?",
    b"Body: not the body\n\n\na\r\nb\rc\n": "\na\nb\rc\n",
    b"no blank line before this\nX: y": "no blank line before this\nX: y",
    b"": "",
    HTML: "<p>x</p>",
    multipart(
        HTML, multipart(HTML, b"\r\ninner\r\n", boundary=b"b2"), b"\r\nouter"
    ): "inner\n",
    multipart(b"\r\n--bogus\r\nnot a boundary --b"): "--bogus\nnot a boundary --b",
    multipart(b""): "",
    multipart(
        HTML, b"Content-Type: message/rfc822\r\n\r\nFrom: b\r\n\r\nattached"
    ): None,
    b"Content-Type: multipart/mixed; boundary=b\n\n--b \n\nnever closed": "never closed",
    b"Content-Type: multipart/mixed\n\nno boundary": None,
}

SUBJECTS = {
    b"Subject: one\nSUBJECT: two\n": "two",
    b"Subject:\r\n a\r\n\tb \r\n": "a\tb",
    b"Subject:\n": "",
    b"Subject: =?utf-8?q?Zo=C3=AB_?=\n =?ISO-8859-1?B?6Q?= x =?utf-8?Q?y?=\n": "Zoë é x y",
    b"Subject: =?utf-8?q?=C3?= =?UTF-8?q?=A9?=\n": "é",
    b"Subject: =?nothing?q?=C3=A9?= =?broken\n": "é =?broken",
    "Subject: raw é x\n".encode() + b"Other: \xff\n": "raw é x",
    b"Subject: \xff\n": "�",
    b"\nSubject: in the body\n": None,
    b"Bad name: x\nSubject: after the headers\n": None,
}


def run_cases(spark, cases, transform, column):
    files_df = make_files_df(
        spark, {str(i): FROM + case for i, case in enumerate(cases)}
    )
    results = collect_as_dict(transform(files_df), "filepath", column)
    return {case: results[str(i)] for i, case in enumerate(cases)}


def test_decodes_valid_and_malformed_bodies(spark):
    assert run_cases(spark, BODIES, messages.original_bodies, "body_raw") == BODIES


def test_header_values_are_unfolded_decoded_and_trimmed(spark):
    assert run_cases(spark, SUBJECTS, messages.parse_messages, "subject") == SUBJECTS


def test_parses_very_long_headers_and_deeply_nested_parts(spark):
    nested_body = b"\r\ndeep"
    for depth in range(1500):
        nested_body = multipart(nested_body, boundary=b"b%d" % depth)
    folded_header = (
        b"To: " + b",\r\n ".join(b"p%d@x.example" % n for n in range(30_000)) + b"\r\n"
    )
    [parsed] = records(
        messages.parse_messages(
            make_files_df(spark, {"1": FROM + folded_header + nested_body})
        )
    )
    assert (len(parsed["to_addrs"]), parsed["body"]) == (30_000, "deep")


def test_files_without_sender_get_rejection_reason_and_retain_raw_content(spark):
    invalid_files = {
        "no_headers": b"\x00\xfe binary",
        "no_sender": b"To: a@x.example\n\nFrom: in the body",
        "blank_sender": FROM + b"from: =?utf-8?q?_?=\n \n\n",
    }
    parsed_df = messages.parse_messages(
        make_files_df(spark, {**invalid_files, "fine": b"From: no address"})
    )
    assert collect_as_dict(parsed_df, "filepath", "reason") == {
        **{name: name for name in invalid_files},
        "fine": None,
    }
    assert collect_as_dict(parsed_df, "filepath", "content") == {
        **invalid_files,
        "fine": None,
    }


def test_attachments_are_numbered_by_position_among_mime_leaf_parts(spark):
    inner = multipart(
        HTML,
        b"Content-Disposition: inline; FILENAME*=utf-8''%C3%A9.txt\r\n\r\nab",
        boundary=b"c",
    )
    files = {
        "mixed": multipart(
            b"Content-Disposition: inline\r\nContent-Type: text/plain; name=x\r\n\r\ntext",
            inner,
            b"Content-Type: Image/PNG\r\nContent-Disposition: Attachment\r\n"
            b"Content-Transfer-Encoding: base64\r\n\r\nAAE=",
            b"Content-Type: message/rfc822\r\n"
            b'Content-Disposition: x; filename="=?utf-8?q?=C3=89?= \\"1\\""\r\n\r\n'
            + inner,
        ),
        "single": b"Content-Disposition: attachment\n\nnot multipart",
    }
    attachments_df = messages.list_attachments(make_files_df(spark, files)).drop("md5")
    assert collect_sorted_tuples(attachments_df) == [
        ("mixed", 3, "text/plain", "é.txt", 2),
        ("mixed", 4, "image/png", None, 2),
        ("mixed", 5, "message/rfc822", 'É "1"', len(inner)),
    ]


def test_header_filter_is_configurable(spark):
    files_df = make_files_df(
        spark,
        {
            "1": message(
                X_Spam="no", x_FILENAME="a.pst", Content_Type="a/b", Message_ID="<1>"
            )
        },
    )
    assert set(collect_as_dict(messages.filter_headers(files_df), "name", "value")) == {
        "from",
        "x-filename",
    }
    filtered_df = messages.filter_headers(
        files_df, drop_prefixes=["x-"], drop=["from"], keep=[]
    )
    assert set(collect_as_dict(filtered_df, "name", "value")) == {
        "content-type",
        "message-id",
    }


readable_text = st.text(
    st.characters(categories=["L", "N", "P"]) | st.just(" "), max_size=200
)
transfer_encodings = st.sampled_from(["base64", "quoted-printable", "8bit"])


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(readable_text, transfer_encodings, st.booleans()), min_size=10)
)
def test_message_bodies_round_trip(spark, cases):
    files = {}
    for i, (text, encoding, has_attachment) in enumerate(cases):
        msg = EmailMessage()
        msg["From"] = "a@x.example"
        msg.set_content(text + "\n", cte=encoding)
        if has_attachment:
            msg.add_attachment(b"\x00", "application", "octet-stream")
        files[str(i)] = bytes(msg)
    parsed = collect_as_dict(
        messages.original_bodies(make_files_df(spark, files)), "filepath", "body_raw"
    )
    assert parsed == {str(i): case[0] + "\n" for i, case in enumerate(cases)}


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(BODIES)), st.integers(0, 200), st.binary(max_size=8)
        ),
        min_size=30,
    )
)
def test_corrupted_messages_do_not_raise(spark, cases):
    corrupted = (
        FROM + case[:offset] + noise + case[offset + 1 :]
        for case, offset, noise in cases
    )
    files_df = make_files_df(
        spark, {str(i): content for i, content in enumerate(corrupted)}
    )
    assert len(records(messages.parse_messages(files_df))) == len(cases)
    records(messages.list_attachments(files_df))


@pytest.fixture(scope="module")
def files(large_archive):
    return {
        file["filepath"]: file["content"]
        for file in stored(large_archive, "mail_files")
    }


@pytest.fixture(scope="module")
def headers(files):
    return {path: stdlib_mail.headers(content) for path, content in files.items()}


@pytest.fixture(scope="module")
def bodies(files, headers):
    return {
        path: stdlib_mail.body(content)
        for path, content in files.items()
        if headers[path].get("from")
    }


def test_bodies_match_stdlib(spark, large_archive, files, bodies):
    expected = [
        (
            path,
            email.message_from_bytes(files[path]).get_content_type(),
            len(stdlib_mail.raw_headers(files[path])),
            body and body.replace("\r\n", "\n"),
        )
        for path, body in bodies.items()
    ]
    assert_same_rows(raw_mail.parse_mime_bodies(spark, large_archive), expected)


def test_cleaned_bodies_match_stdlib(spark, large_archive, bodies):
    def clean_body(body):
        n_non_ascii = sum(char.isalpha() and not char.isascii() for char in body)
        return (
            regex.sub(r"[^\p{L}\p{M}\p{N}_]+", " ", body),
            regex.sub(r"[^A-Za-z0-9_]+", " ", body),
            n_non_ascii,
        )

    expected = [
        (path, *([None] * 3 if body is None else clean_body(body)))
        for path, body in bodies.items()
    ]
    assert_same_rows(raw_mail.clean_bodies_unicode(spark, large_archive), expected)


def test_filtered_headers_match_stdlib(spark, large_archive, headers):
    expected = [
        (path, name, value)
        for path, fields in headers.items()
        for name, value in fields.items()
        if name == "x-filename"
        or not (name == "message-id" or name.startswith(("x-", "content-")))
    ]
    assert_same_rows(raw_mail.filter_mail_headers(spark, large_archive), expected)


def test_header_counts_match_stdlib(spark, large_archive, files):
    entries_by_header = defaultdict(list)
    for path, content in files.items():
        for name, value in stdlib_mail.raw_headers(content):
            entries_by_header[name].append((path, value))
    retained_headers = "date from to cc bcc subject mime-version x-filename".split()
    expected = [
        (
            name,
            len(dict(entries)),
            len(entries),
            Counter(value for _, value in entries)[""],
            name in retained_headers,
        )
        for name, entries in entries_by_header.items()
    ]
    assert_same_rows(raw_mail.header_census(spark, large_archive), expected)


def test_dates_match_stdlib(spark, large_archive, headers):
    expected = [
        (path, fields.get("date"), stdlib_mail.parse_timestamp(fields.get("date")))
        for path, fields in headers.items()
    ]
    assert_same_rows(raw_mail.parse_date_headers(spark, large_archive), expected)


def test_recipients_match_stdlib(spark, large_archive, headers):
    def split_recipients(value):
        recipients, in_quotes = [""], False
        for char in value:
            in_quotes ^= char == '"'
            if char == "," and not in_quotes:
                recipients.append("")
            else:
                recipients[-1] += char
        return recipients

    expected = [
        (path, field, pos, recipient.strip(), address(recipient))
        for path, fields in headers.items()
        for field in {"to", "cc", "bcc"} & set(fields)
        for pos, recipient in enumerate(split_recipients(fields[field]))
    ]
    assert_same_rows(
        raw_mail.split_recipients_quote_aware(spark, large_archive), expected
    )


def test_attachments_match_stdlib(spark, large_archive, files):
    expected = []
    for path, content in files.items():
        msg = email.message_from_bytes(content)
        for part_number, part in enumerate(
            stdlib_mail.leaves(msg) if msg.is_multipart() else (), 1
        ):
            if part.get_content_disposition() == "attachment" or part.get_filename():
                data = part.get_payload(decode=True)
                checksum = hashlib.md5(data).hexdigest()
                expected.append(
                    (
                        path,
                        part_number,
                        part.get_content_type(),
                        part.get_filename(),
                        len(data),
                        checksum,
                    )
                )
    assert_same_rows(raw_mail.attachment_inventory(spark, large_archive), expected)
