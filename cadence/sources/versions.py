"""Tables that change in whole versions, with writers that notice each other.

A versioned table is a folder. Rows lie in folders of their own under
``data``, and every version is one small file under ``versions`` that lists the
data folders it is made of. A writer first writes its rows, where no reader
looks, and then moves the finished list to the next number. A reader takes the
highest number, so it sees the old version or the new one, never a mix, and a
version stays readable while later ones are written. The move fails if another
writer took that number first.

A version can carry labels of the steps that made it: of all of them while rows
are only added, and of the last one when rows are replaced. A step that is
repeated after a failure finds its label and changes nothing.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cadence.sources.files import child_names, move_new, read_text, write_text


class VersionConflict(RuntimeError):
    """Another writer has published a version since the one a change was based on."""


@dataclass(frozen=True)
class Version:
    """One state of a table: its number (0 before the first), its data folders and the labels of the steps behind it."""

    number: int = 0
    folders: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()


def current_version(spark: SparkSession, path: str) -> Version:
    """The newest version of the table at ``path``."""
    numbers = [int(n) for n in child_names(spark, f"{path}/versions") if n.isdigit()]
    if not numbers:
        return Version()
    found = json.loads(read_text(spark, f"{path}/versions/{max(numbers):012d}"))
    return Version(max(numbers), tuple(found["folders"]), tuple(found["labels"]))


def read_version(spark: SparkSession, path: str, schema, version: Version | None = None) -> DataFrame:
    """Rows of a version, by default the newest; no rows before the first one."""
    version = version or current_version(spark, path)
    if not version.folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/data/{folder}" for folder in version.folders))


def publish(rows: DataFrame, path: str, base: Version, append: bool = False, label: str | None = None) -> Version:
    """Make ``rows`` the next version after ``base``, or add them to what ``base`` holds.

    Raises ``VersionConflict`` when ``base`` is no longer the newest version.
    With a ``label`` that ``base`` already carries, nothing is written.
    """
    spark = rows.sparkSession
    if label is not None and label in base.labels:
        return base
    if current_version(spark, path).number != base.number:
        raise VersionConflict(f"{path} has changed since version {base.number}")
    folder = uuid.uuid4().hex
    rows.write.parquet(f"{path}/data/{folder}")
    labels = (base.labels if append else ()) + ((label,) if label is not None else ())
    version = Version(base.number + 1, (*base.folders, folder) if append else (folder,), labels)
    draft = f"{path}/drafts/{folder}"
    write_text(spark, draft, json.dumps({"folders": version.folders, "labels": version.labels}))
    if not move_new(spark, draft, f"{path}/versions/{version.number:012d}"):
        raise VersionConflict(f"{path} has changed since version {base.number}")
    return version
