"""The list of links to load, stored as plain text that can be replaced atomically."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from offerlake.sources.files import read_lines
from offerlake.sources.filesystem import Location


class LinkList:
    """A link list stored in `version-<n>` and `backup-<time>` subfolders. The highest version is current.

    Each subfolder holds text files that preserve line order when read in name order. Older versions
    are unused and safe to delete; backups should be retained.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Location(spark, folder)

    def current_path(self) -> str | None:
        name = self._folder.last_name("version-*")
        return name and f"{self._folder.path}/{name}"

    def backup_paths(self) -> list[str]:
        """Return the backup paths, oldest first."""
        return [
            f"{self._folder.path}/{name}" for name in self._folder.names("backup-*")
        ]

    def read(self) -> DataFrame:
        """Read the current version as `(line_no, line_text)`."""
        if not (path := self.current_path()):
            raise FileNotFoundError(f"There is no link list in {self._folder.path}")
        return read_lines(self.spark, path)

    def replace(
        self,
        lines: DataFrame,
        text: str = "url",
        order: str = "line_no",
        backup: bool = True,
    ) -> None:
        """Replace the list with the `text` column. The previous version stays current until the write completes."""
        previous_name = self._folder.last_name("version-*")
        previous_version = (
            int(previous_name.removeprefix("version-")) if previous_name else 0
        )
        staging_folder = self._folder / f"draft-{uuid.uuid4().hex}"
        lines.orderBy(order).select(text).write.text(staging_folder.path)
        staging_folder.move_to(self._folder / f"version-{previous_version + 1:010d}")
        if previous_name and backup:
            (self._folder / previous_name).move_to(
                self._folder / f"backup-{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
            )
