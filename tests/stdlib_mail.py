"""Slow reference mail parser built on the standard library, used to validate the fast parser."""

import codecs
import email
import email.policy
import email.utils
import re
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from email.message import Message


def raw_headers(content: bytes) -> list[tuple[str, str]]:
    headers = email.message_from_bytes(content).raw_items()
    decoded = (
        (name, value.encode("ascii", "surrogateescape").decode("utf-8", "replace"))
        for name, value in headers
    )
    return [
        (name.lower(), re.sub(r"\r?\n", "", value).strip()) for name, value in decoded
    ]


def headers(content: bytes) -> dict[str, str]:
    header_factory = email.policy.default.header_factory
    return {
        name: str(header_factory("Subject", value)).strip()
        for name, value in raw_headers(content)
    }


def leaves(part: Message) -> Iterator[Message]:
    if part.get_content_maintype() != "multipart":
        yield part
    elif part.is_multipart():
        for child in part.get_payload():
            yield from leaves(child)


def body(content: bytes) -> str | None:
    root = email.message_from_bytes(content)
    part = next(
        (
            leaf
            for leaf in leaves(root)
            if leaf is root or leaf.get_content_type() == "text/plain"
        ),
        None,
    )
    if part is None:
        return None
    try:
        charset = codecs.lookup(part.get_content_charset("utf-8")).name
    except LookupError:
        charset = "utf-8"
    return part.get_payload(decode=True).decode(charset, "replace")


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        if re.match(r"\d{4}-", text):
            timestamp = datetime.fromisoformat(text)
            return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
        *fields, offset = email.utils.parsedate_tz(text)
        year = int(re.search(r"[A-Za-z]{3} (\d+) \d+:", text)[1])
        year += 2000 if year < 50 else 1900 if year < 100 else 0
        return datetime(year, *fields[1:6], tzinfo=UTC) - timedelta(seconds=offset or 0)
    except (TypeError, ValueError):
        return None


def is_mail(file: dict) -> bool:
    return bool(file["content"]) and file["filepath"].rsplit("/", 1)[-1][0] not in "._"


def parse_valid_emails(files: list[dict]) -> list[dict]:
    """Parse valid mail files into email records without ids, sorted by file path in byte order."""
    emails = []
    for file in sorted(
        filter(is_mail, files), key=lambda file: file["filepath"].encode()
    ):
        header_map, body_text = headers(file["content"]), body(file["content"])
        if header_map.get("from"):
            recipients = {
                f"{name}_addrs": (
                    [addr.strip() for addr in header_map[name].split(",")]
                    if name in header_map
                    else None
                )
                for name in ("to", "cc", "bcc")
            }
            emails.append(
                {
                    "sent_at": parse_timestamp(header_map.get("date")),
                    "sender": header_map["from"],
                    **recipients,
                    "subject": header_map.get("subject"),
                    "body": body_text
                    and re.sub(r"\W+", " ", body_text, flags=re.ASCII),
                    "filepath": file["filepath"],
                    "mime_version": header_map.get("mime-version"),
                    "x_filename": header_map.get("x-filename"),
                }
            )
    return emails


def assign_ids(emails: list[dict], last_id: int = 0) -> list[dict]:
    return [{"id": email_id, **row} for email_id, row in enumerate(emails, last_id + 1)]
