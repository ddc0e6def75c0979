"""Atomic, versioned publishing of multiple outputs.

    <path>/versions/<number>-<token>/...   the outputs of one run
    <path>/commits/<number>.json           the manifest that commits that version

Each version is written to its own folder and published by a single rename of its manifest. Nothing
is overwritten, so readers keep a consistent view even during long reads or after a writer fails.
The manifest also records the version's lineage, which lets a job skip outputs that are already up
to date.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from placeweave.sources.folders import (
    list_child_names,
    read_text_file,
    write_text_atomically,
)


class PublishedVersion(NamedTuple):
    """The output ``folder`` of one run and the metadata (``facts``) recorded in its manifest."""

    folder: str
    facts: dict[str, Any]


class VersionedOutput:
    """Reads and publishes output versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    def versions(self) -> Iterator[PublishedVersion]:
        """Yield all published versions, newest first."""
        for name in reversed(self._commits()):
            manifest = json.loads(
                read_text_file(self._spark, f"{self._path}/commits/{name}")
            )
            yield PublishedVersion(
                f"{self._path}/{manifest['folder']}", manifest["facts"]
            )

    def current(self, **expected_facts: Any) -> PublishedVersion | None:
        """Return the latest version if its metadata includes ``expected_facts``, otherwise None."""
        latest = next(self.versions(), None)
        return (
            latest
            if latest and expected_facts.items() <= latest.facts.items()
            else None
        )

    def folder(self) -> str:
        """Return the output folder of the latest version."""
        if not (latest := self.current()):
            raise FileNotFoundError(f"Nothing has been published in {self._path}")
        return latest.folder

    @contextmanager
    def publishing(self, **facts: Any) -> Iterator[PublishedVersion]:
        """Yield a new version for outputs and metadata, and publish it if the block succeeds.

        If two writers run concurrently, the second to commit fails and readers never see its output.
        """
        version_number = max(
            (int(name.removesuffix(".json")) + 1 for name in self._commits()), default=0
        )
        folder = f"versions/{version_number:06d}-{uuid.uuid4().hex[:8]}"
        version = PublishedVersion(f"{self._path}/{folder}", facts)
        yield version
        manifest = json.dumps({"folder": folder, "facts": version.facts}, indent=1)
        commit_path = f"{self._path}/commits/{version_number:06d}.json"
        write_text_atomically(
            self._spark, manifest, f"{version.folder}/_manifest", commit_path
        )

    def _commits(self) -> list[str]:
        names = list_child_names(self._spark, f"{self._path}/commits")
        return [
            name for name in names if name.endswith(".json") and name[:-5].isdigit()
        ]


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Resolve ``<out>/<name>`` in the latest version of ``<out>``; return other paths unchanged."""
    parent, _, name = path.rstrip("/").rpartition("/")
    is_candidate = (
        parent.strip("/") and not parent.rstrip("/").endswith(":") and name.isalpha()
    )
    latest = VersionedOutput(spark, parent).current() if is_candidate else None
    is_published = latest and name in list_child_names(spark, latest.folder)
    return f"{latest.folder}/{name}" if is_published else path
