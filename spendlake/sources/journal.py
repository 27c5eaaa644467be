"""Small, durable state stored alongside a table, such as which days or batches are complete."""

import json

from spendlake.sources.files import Folder


class Journal:
    """A JSON object stored as versioned files, where the highest version is the current state.

    Each update atomically adds one file, so a crash leaves either the old state or the new one.
    Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._last_seen = (0, "{}")

    def read(self) -> dict:
        """Return the current state, which is empty before the first update."""
        return json.loads(self._latest()[1])

    def update(self, changes: dict) -> None:
        """Set the given top-level keys, leaving the others unchanged."""
        version, current_json = self._latest()
        updated_json = json.dumps(json.loads(current_json) | changes, sort_keys=True)
        if updated_json != current_json:
            self._folder.add_text(_file_name(version + 1), updated_json)
            self._last_seen = (version + 1, updated_json)

    def _latest(self) -> tuple[int, str]:
        # Versions are immutable, so a stream that adds one per batch need not list them each time.
        cached_version, _ = self._last_seen
        if (
            cached_version == 0
            or (self._folder / _file_name(cached_version + 1)).exists()
        ):
            for name in self._folder.glob("[0-9]*.json")[-1:]:
                self._last_seen = (
                    int(name.removesuffix(".json")),
                    self._folder.read_text(name),
                )
        return self._last_seen


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
