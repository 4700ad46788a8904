"""Replace or empty a directory without risking data loss.

A new version is staged in the sibling path ``_versions/<name>`` and renamed into place once it is complete. Replaced
or removed data is archived there and never deleted, since retention is up to the data owner. This requires a file
system with atomic directory renames.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from tallyhouse.sources.folders import Folder, TemporaryFolder

_OUTGOING = "outgoing"


def _get_versions_folder(folder: Folder) -> Folder:
    parent, _, name = folder.absolute_path().rpartition("/")
    return Folder(folder.spark, f"{parent}/_versions/{name}")


def _generate_version_name(reason: str) -> str:
    return (
        f"{reason}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )


def list_previous_versions(folder: Folder) -> list[Folder]:
    """Return the replaced versions, oldest first."""
    versions_dir = _get_versions_folder(folder)
    return [
        versions_dir.child(name)
        for name in versions_dir.names()
        if name.startswith("replaced")
    ]


def get_current_version(folder: Folder) -> Folder:
    """Return ``folder``, or its backup if an incomplete swap has left it missing."""
    if (
        not folder.exists()
        and (backup_dir := _get_versions_folder(folder).child(_OUTGOING)).exists()
    ):
        return backup_dir
    return folder


@contextmanager
def new_version(folder: Folder) -> Iterator[Folder]:
    """Yield an empty staging directory that replaces ``folder`` on success and is deleted if the block raises."""
    versions_dir = _get_versions_folder(folder)
    staging_dir = TemporaryFolder.make_in(versions_dir, "incoming")
    backup_dir = versions_dir.child(_OUTGOING)

    def archive_or_restore_backup() -> None:
        if backup_dir.exists():
            backup_dir.rename(
                versions_dir.child(_generate_version_name("replaced"))
                if folder.exists()
                else folder
            )

    try:
        yield staging_dir
    except BaseException:
        staging_dir.remove()
        raise
    archive_or_restore_backup()
    if folder.exists():
        folder.rename(backup_dir)
    try:
        staging_dir.rename(folder)
    finally:
        archive_or_restore_backup()


def archive_subfolders(folder: Folder, names: Sequence[str]) -> None:
    """Move the contents of the named subdirectories to the versions directory, leaving them empty."""
    archive_dir = _get_versions_folder(folder).child(
        _generate_version_name("withdrawn")
    )
    for name in names:
        if folder.child(name).names():
            archive_dir.make()
            folder.child(name).rename(archive_dir.child(name))
            folder.child(name).make()
