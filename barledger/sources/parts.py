"""Folder naming for tables, and tracking of the folders in a table's current snapshot.

Every write goes to a new folder, a *part*, committed by an empty marker file of the same name::

    <root>/curated_bars/000001.full.<label>.dated-<token>/period=202406/part-*.parquet
    <root>/curated_bars/000002.upsert.<label>.<token>/part-*.parquet
    <root>/curated_bars/_done/000001.full.<label>.dated-<token>
    <root>/curated_bars/_taken/000001
"""

import posixpath
import re
from typing import NamedTuple

# Part kinds. FULL replaces all earlier parts, and has the suffix "-<bucket count>" if bucketed.
# FOLDED compacts the latest upserts, and its suffix "-<count>" gives how many it replaces. PATCH
# replaces all folders except those listed in its metadata file.
FULL = "full"
APPEND = "append"
UPSERT = "upsert"
FOLDED = "folded"
PATCH = "patch"

# Token prefix for parts that are partitioned by period.
DATED_PREFIX = "dated-"

MARKERS, CLAIMS = "_done", "_taken"
LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
PART_NAME_PATTERN = re.compile(rf"[0-9]+(\.{LABEL_PATTERN.pattern}){{3}}")


class Part(NamedTuple):
    """A write's output folder. The random token isolates a retry from a failed attempt's files."""

    number: str
    kind: str
    label: str
    token: str

    @property
    def name(self) -> str:
        return ".".join(self)

    @classmethod
    def at(cls, path: str) -> "Part | None":
        """Parse a part from its path, or return None if the path is not a part folder."""
        name = posixpath.basename(path)
        return cls(*name.split(".")) if PART_NAME_PATTERN.fullmatch(name) else None

    @property
    def is_dated(self) -> bool:
        return self.token.startswith(DATED_PREFIX)

    @property
    def upserts(self) -> int:
        """The number of upserts represented by an ``UPSERT`` or compacted (``FOLDED``) part."""
        return int(self.kind.partition("-")[2] or 1)


class Contents(NamedTuple):
    """A table snapshot: base folders and the upsert folders that override them, oldest first."""

    settled: list[str]
    upserts: list[str]
    buckets: int = 0

    @property
    def folders(self) -> list[str]:
        return self.settled + self.upserts

    def after(self, part: Part, path: str) -> "Contents":
        """Return the snapshot that results from committing ``part``, located at ``path``."""
        kind, _, buckets = part.kind.partition("-")
        if kind == FULL:
            return Contents([path], [], int(buckets or 0))
        if kind == APPEND:
            return self._replace(settled=[*self.settled, path])
        remaining = [] if part.kind == FOLDED else list(self.upserts)
        replaced_count = 0
        while kind == FOLDED and remaining and replaced_count < part.upserts:
            replaced_count += Part.at(remaining.pop()).upserts
        return self._replace(upserts=[*remaining, path])
