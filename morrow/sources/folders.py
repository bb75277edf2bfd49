"""Versioned output folders with atomic writes, on any Hadoop-compatible file system.

Outputs are never overwritten. Each write goes to a new numbered subfolder and is committed by a small
JSON manifest with the same number; the latest manifest identifies the current version. A failed write
leaves no manifest, so readers continue to see the previous version.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from morrow.session import get_shared_path

log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v(\d{8})(\.json)?")


@dataclass(frozen=True)
class Folder:
    """A file system path or URI. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        fs, path = self._open()
        return (
            sorted(entry.getPath().getName() for entry in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._open()
        fs.mkdirs(path)

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._open()
        _, destination = target._open()
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_json(self, name: str) -> dict:
        """Read and parse a small JSON file in the folder."""
        fs, path = (self / name)._open()
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, content: dict) -> None:
        """Atomically create a small JSON file."""
        self.write_bytes(name, json.dumps(content).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = self / f"_{name}.draft"
        fs, path = temp_file._open()
        with closing(fs.create(path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self / name)

    def _open(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Version:
    """A single version of an output. ``facts`` holds the metadata stored in its manifest."""

    output: Folder
    name: str
    facts: dict = field(default_factory=dict)

    @property
    def folder(self) -> Folder:
        """The folder containing this version's data files."""
        return self.output / self.name


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """A job's output folder: ``path``, or a new folder under ``spark.checkpoint.dir``."""
    return (
        Folder(spark, str(path))
        if path
        else Folder(spark, get_shared_path(spark)) / f"run-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Make a new folder under ``spark.checkpoint.dir``, and remove that folder when the block ends."""
    folder = Folder(spark, get_shared_path(spark)) / f"scratch-{uuid.uuid4().hex}"
    folder.create()
    try:
        yield folder
    finally:
        fs, path = folder._open()
        fs.delete(path, True)


@contextmanager
def new_version(output: Folder) -> Iterator[Version]:
    """Yield a new version to write to, and commit it as the current version if the block succeeds."""
    version_numbers = [
        int(match[1])
        for match in map(_VERSION_PATTERN.fullmatch, output.names())
        if match
    ]
    version = Version(output, f"v{max(version_numbers, default=0) + 1:08d}")
    yield version
    output.write_json(f"{version.name}.json", version.facts)
    log.info("wrote %s", version.folder.path)


def find_current_version(output: Folder) -> Version | None:
    """Return the latest committed version of an output, or None if there is none."""
    manifests = [
        match[0]
        for match in map(_VERSION_PATTERN.fullmatch, output.names())
        if match and match[2]
    ]
    return (
        Version(
            output, manifests[-1].removesuffix(".json"), output.read_json(manifests[-1])
        )
        if manifests
        else None
    )


def require_current_version(output: Folder) -> Version:
    """Return the latest committed version of an output, raising ``FileNotFoundError`` if there is none."""
    version = find_current_version(output)
    if version is None:
        raise FileNotFoundError(f"nothing has been written to {output.path}")
    return version


def list_superseded_versions(output: Folder) -> list[Folder]:
    """List older version folders that the current version no longer references, for a retention job to expire."""
    current = require_current_version(output)
    referenced = {
        part.split("/")[0] for part in current.facts.get("parts", {}).values()
    }
    folders = [
        match[0]
        for match in map(_VERSION_PATTERN.fullmatch, output.names())
        if match and not match[2]
    ]
    return [
        output / name
        for name in folders
        if name < current.name and name not in referenced
    ]
