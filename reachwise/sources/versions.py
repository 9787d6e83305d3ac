"""Versioned outputs with atomic overwrites and appends.

Spark's overwrite mode deletes the old data first, so a failed job loses it, and a job cannot
overwrite a table that it reads. Here each write goes to a new numbered subfolder and is committed
only once its marker file exists. Concurrent writers to a folder are not supported. For external
readers, the ``_CURRENT`` file lists the subfolders in the current snapshot, one per line.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from reachwise.sources.folder import Folder, OwnedFolder

_COMMIT_MARKER_FILE = "_COMPLETE"
_CURRENT_POINTER_FILE = "_CURRENT"
_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>replace|append)-(?P<token>[0-9a-f]+)-?(?P<tag>\w*)"
)


@dataclass(frozen=True)
class Version:
    """A committed write. ``token`` is its unique ID and ``tag`` is a writer-supplied label."""

    path: str
    token: str
    tag: str


def compute_input_tag(*inputs: object) -> str:
    """Fingerprint ``inputs`` so a later run can check whether a version was built from them."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


class VersionedFolder:
    """A folder whose current snapshot is its latest overwrite plus any subsequent appends."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._written: list[OwnedFolder] = []
        self._complete: set[str] = set()

    def current(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first."""
        versions = []
        for match in reversed(self._names()):
            if (
                match[0] in self._complete
                or (self.folder / f"{match[0]}/{_COMMIT_MARKER_FILE}").exists()
            ):
                self._complete.add(match[0])
                path = f"{self.folder.path}/{match[0]}"
                versions.append(Version(path, match["token"], match["tag"]))
                if match["kind"] == "replace":
                    break
        return versions[::-1]

    def latest(self) -> Version | None:
        versions = self.current()
        return versions[-1] if versions else None

    def superseded(self) -> list[str]:
        """Return paths of replaced and uncommitted writes, which a retention policy may delete."""
        active_paths = {version.path for version in self.current()}
        paths = (f"{self.folder.path}/{match[0]}" for match in self._names())
        return [path for path in paths if path not in active_paths]

    @contextmanager
    def writing(self, *, append: bool = False, tag: str = "") -> Iterator[str]:
        """Yield the path of an empty version folder and commit it if the block succeeds.

        After an overwrite, older versions written by this instance are deleted, except for the
        previous snapshot, which may still have readers. Versions from earlier runs are retained.
        """
        matches = self._names()
        previous_paths = {version.path for version in self.current()}
        version_number = int(matches[-1]["number"]) + 1 if matches else 1
        write_mode = "append" if append else "replace"
        version_name = f"{version_number:08d}-{write_mode}-{uuid.uuid4().hex[:12]}-{tag}".removesuffix(
            "-"
        )
        if not _VERSION_NAME_PATTERN.fullmatch(version_name):
            raise ValueError(
                f"A tag holds only letters, digits and underscores, not {tag!r}"
            )
        version_folder = self.folder.make(version_name)
        try:
            yield version_folder.path
        except Exception:
            version_folder.remove()
            raise
        (version_folder / _COMMIT_MARKER_FILE).touch()
        active_names = (
            sorted(path.rpartition("/")[2] for path in previous_paths) if append else []
        )
        (self.folder / _CURRENT_POINTER_FILE).write_text(
            "".join(f"{entry}\n" for entry in [*active_names, version_name])
        )
        if not append:
            for old_folder in self._written:
                if old_folder.path not in previous_paths:
                    old_folder.remove()
            self._written = [
                old_folder
                for old_folder in self._written
                if old_folder.path in previous_paths
            ]
        self._written.append(version_folder)

    def _names(self) -> list[re.Match]:
        return [
            match
            for name in self.folder.names()
            if (match := _VERSION_NAME_PATTERN.fullmatch(name))
        ]
