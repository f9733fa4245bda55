"""Versioned directories that provide atomic writes without modifying existing data."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from mailmill.sources.filesystem import SharedPath

_NAME = re.compile(r"(\d+)-([a-z]+)(?:-([\w-]+))?")
_MARKER = ".committed"


class Version(NamedTuple):
    number: int
    kind: str
    label: str
    name: str


def _parse_versions_desc(names: list[str]) -> list[Version]:
    matches = filter(None, map(_NAME.fullmatch, names))
    return sorted(
        (
            Version(int(match[1]), match[2], match[3] or "", match[0])
            for match in matches
        ),
        reverse=True,
    )


class Versions:
    """Manages version subdirectories named `<number>-<kind>[-<label>]`. Assumes one writer at a time.

    A version is committed once the empty marker file `<name>.committed`, which is written last,
    exists next to it. Uncommitted output from an interrupted job is never read or reused.
    """

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def present(self) -> list[Version]:
        """Return all versions that have a subdirectory, committed or not, newest first."""
        return _parse_versions_desc(self.folder.names())

    def committed(self) -> list[Version]:
        """Return the committed versions, newest first."""
        return _parse_versions_desc(
            [
                name.removesuffix(_MARKER)
                for name in self.folder.names()
                if name.endswith(_MARKER)
            ]
        )

    def latest(self) -> Version | None:
        return next(iter(self.committed()), None)

    @contextmanager
    def writing(self, kind: str, label: str = "") -> Iterator[SharedPath]:
        """Yield the path of the next version, and commit it if the block exits without an exception."""
        next_number = max((version.number for version in self.present()), default=0) + 1
        name = f"{next_number:06d}-{kind}" + (f"-{label}" if label else "")
        if not _NAME.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        yield self.folder / name
        (self.folder / f"{name}{_MARKER}").touch()
