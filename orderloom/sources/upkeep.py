"""Find unreferenced data folders in a zone."""

import re

from orderloom.sources.zone import Zone

RETAINED_VERSIONS = 7


def unused_folders(zone: Zone, kept_versions: int = RETAINED_VERSIONS) -> list[str]:
    """List data folders not referenced by the last ``kept_versions`` commits, left by old versions or killed jobs.

    Deletion is left to the caller, since it depends on how long readers run and on retention requirements.
    Folders that a running job may still commit are always excluded.
    """
    if kept_versions < 1:
        raise ValueError("the latest version must be kept")
    latest_version = zone.latest_version()
    referenced_folders = {
        (name, folder)
        for version in range(
            max(latest_version - kept_versions, 0) + 1, latest_version + 1
        )
        for name, table in zone.snapshot(version).stored.items()
        for folder in (*table.folders, *table.update_folders)
    }

    def targets_committed_version(folder_name: str) -> bool:
        version_match = re.fullmatch(r"v(\d+)-[0-9a-f]{32}", folder_name)
        return version_match is not None and int(version_match[1]) <= latest_version

    return [
        folder.path
        for table in zone.files.children(zone.root)
        for folder in zone.files.children(table.path)
        if targets_committed_version(folder.name)
        and (table.name, folder.name) not in referenced_folders
    ]
