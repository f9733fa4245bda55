"""MIME parsing that Spark SQL cannot express: charsets, transfer encodings and multipart bodies.

The helpers process one value at a time and never raise on malformed messages. The column functions at
the end of the module apply them to Arrow batches.
"""

import binascii
import hashlib
import re
from collections.abc import Iterator
from email.message import Message
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from mailmill.functions.text import strip

_HEADER_BLOCK = re.compile(rb"((?:[!-9;-~]+:.*(?:\n[ \t].*)*\n?)*)(?:\r?\n)?")
_CONTENT_HEADER = re.compile(
    rb"^content-([a-z-]+):(.*(?:\n[ \t].*)*)", re.IGNORECASE | re.MULTILINE
)
_PARAMETER = re.compile(r';\s*([^\s=;"]+)\s*=\s*(?:"((?:[^"\\]|\\.)*)"|([^;\s]*))')
_ENCODED_WORD = re.compile(r"=\?([^?*\s]+)(?:\*[^?\s]*)?\?([bBqQ])\?([^?]*)\?=")
_ENCODED_RUN = re.compile(rf"{_ENCODED_WORD.pattern}(?:\s*{_ENCODED_WORD.pattern})*")


def _decode_bytes(data: bytes, charset: str | None) -> str:
    try:
        # Some codecs can produce lone surrogates, which Arrow rejects.
        return (
            data.decode(charset or "utf-8", "replace")
            .encode("utf-8", "replace")
            .decode()
        )
    except (LookupError, ValueError):
        return data.decode("utf-8", "replace")


def _decode_base64(data: bytes) -> bytes:
    try:
        return binascii.a2b_base64(data + b"==")
    except binascii.Error:
        base64_chars = re.sub(rb"[^A-Za-z0-9+/]", b"", data)
        return binascii.a2b_base64(base64_chars[: len(base64_chars) // 4 * 4])


def _decode_run(run: re.Match) -> str:
    """Decode adjacent encoded words with the same charset together, since a character may span two words."""
    decoded_chunks = []
    for charset, words in groupby(
        _ENCODED_WORD.findall(run[0]), key=lambda word: word[0].lower()
    ):
        data = b"".join(
            (
                _decode_base64(text.encode())
                if encoding in "bB"
                else binascii.a2b_qp(text.encode(), header=True)
            )
            for _, encoding, text in words
        )
        decoded_chunks.append(_decode_bytes(data, charset))
    return "".join(decoded_chunks)


def _decode_words(value: str) -> str:
    return _ENCODED_RUN.sub(_decode_run, value)


class _Part:
    """A MIME message or part, with its Content-* headers and raw payload."""

    def __init__(self, data: bytes):
        header_match = _HEADER_BLOCK.match(data)
        self.payload = data[header_match.end() :]
        self.headers = {
            name.decode()
            .lower(): value.decode("utf-8", "replace")
            .replace("\r\n", "")
            .replace("\n", "")
            .strip()
            for name, value in _CONTENT_HEADER.findall(header_match[1])
        }
        declared_type = self.keyword("type")
        self.content_type = (
            declared_type if declared_type.count("/") == 1 else "text/plain"
        )
        self.is_multipart = self.content_type.startswith("multipart/")

    def keyword(self, header: str) -> str:
        return self.headers.get(header, "").partition(";")[0].strip().lower()

    def type_parameter(self, name: str) -> str | None:
        params = _PARAMETER.findall(self.headers.get("type", ""))
        return next(
            (
                quoted or unquoted
                for key, quoted, unquoted in params
                if key.lower() == name
            ),
            None,
        )

    def filename(self) -> str | None:
        disposition = Message()
        disposition["content-disposition"] = self.headers.get("disposition", "")
        try:
            name = disposition.get_param("filename", header="content-disposition")
        except (TypeError, ValueError):
            return None
        if isinstance(name, tuple):
            return _decode_bytes(name[2].encode("raw-unicode-escape"), name[0])
        return name and _decode_words(name)

    def data(self) -> bytes:
        encoding = self.keyword("transfer-encoding")
        if encoding == "base64":
            return _decode_base64(self.payload)
        return (
            binascii.a2b_qp(self.payload)
            if encoding == "quoted-printable"
            else self.payload
        )

    def children(self) -> Iterator["_Part"]:
        boundary = self.type_parameter("boundary")
        if not boundary:
            return
        for raw_part in self._between(b"\n--" + boundary.rstrip().encode()):
            yield _Part(raw_part)

    def _between(self, delimiter: bytes) -> Iterator[bytes]:
        data = b"\n" + self.payload + b"\n"
        start = None
        delimiter_pos = -1
        while (delimiter_pos := data.find(delimiter, delimiter_pos + 1)) >= 0:
            line_end = data.index(b"\n", delimiter_pos + len(delimiter))
            suffix = data[delimiter_pos + len(delimiter) : line_end].rstrip()
            if suffix not in (b"", b"--"):
                continue
            if start is not None:
                yield data[start:delimiter_pos].removesuffix(b"\r")
            if suffix:
                return
            start = line_end + 1
        if start is not None:
            yield data[start:-1]

    def leaves(self) -> Iterator["_Part"]:
        """Yield leaf parts depth-first, using a stack so that deep nesting can't exceed the recursion limit."""
        stack = [self]
        while stack:
            part = stack.pop()
            if part.is_multipart:
                stack.extend(reversed(list(part.children())))
            else:
                yield part


def _read_body(content: bytes) -> tuple[str, str | None]:
    message = _Part(content)
    body_parts = (
        part
        for part in message.leaves()
        if part is message or part.content_type == "text/plain"
    )
    part = next(body_parts, None)
    return message.content_type, part and _decode_bytes(
        part.data(), part.type_parameter("charset")
    )


def _read_attachments(content: bytes) -> list[tuple]:
    message = _Part(content)
    attachment_rows = []
    for part_no, part in enumerate(message.leaves() if message.is_multipart else (), 1):
        filename = part.filename() if "disposition" in part.headers else None
        if filename is not None or part.keyword("disposition") == "attachment":
            data = part.data()
            checksum = hashlib.md5(data, usedforsecurity=False).hexdigest()
            attachment_rows.append(
                (part_no, part.content_type, filename, len(data), checksum)
            )
    return attachment_rows


def decode_header(value: Column, allow_pushdown: bool = False) -> Column:
    """Decode the RFC 2047 encoded words in an unfolded header value and trim the result.

    Unless `allow_pushdown` is set, the UDF is marked nondeterministic to block predicate pushdown.
    Otherwise Spark would duplicate the entire parsing expression in any filter on the result.
    """

    @arrow_udf("string")
    def decode_words(values: pa.Array) -> pa.Array:
        is_encoded = pc.fill_null(pc.match_substring(values, "=?"), False)
        decoded = [
            _decode_words(text) for text in values.filter(is_encoded).to_pylist()
        ]
        return pc.replace_with_mask(values, is_encoded, pa.array(decoded, values.type))

    return strip(
        (decode_words if allow_pushdown else decode_words.asNondeterministic())(value)
    )


def decode_body(content: Column) -> Column:
    """Decode a message body into a `(content_type, text)` struct.

    For multipart messages, `text` is the first text/plain part, or null if there is none. A missing or
    unknown charset falls back to UTF-8, and undecodable bytes are replaced with U+FFFD.
    """
    body_type = pa.struct({"content_type": pa.string(), "text": pa.string()})

    @arrow_udf("content_type string, text string")
    def read_body(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_read_body(data or b"") for data in contents.to_pylist()], body_type
        )

    return read_body(content)


def attachments(content: Column) -> Column:
    """Return attachment metadata for a multipart message. `part_no` is the 1-based index among all leaf parts."""
    attachment_type = pa.struct(
        {
            "part_no": pa.int32(),
            "content_type": pa.string(),
            "filename": pa.string(),
            "n_bytes": pa.int64(),
            "md5": pa.string(),
        }
    )

    @arrow_udf(
        "array<struct<part_no int, content_type string, filename string, n_bytes bigint, md5 string>>"
    )
    def read_attachments(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_read_attachments(data or b"") for data in contents.to_pylist()],
            pa.list_(attachment_type),
        )

    return read_attachments(content)
