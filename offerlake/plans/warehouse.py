"""The warehouse directory where jobs store their tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from offerlake.schema import OFFER_KEY
from offerlake.session import create_scratch_folder
from offerlake.sources.link_list import LinkList
from offerlake.sources.offer_table import OfferTable
from offerlake.sources.versioned import VersionedTable

QUARANTINE_SCHEMA = (
    StructType()
    .add("origin", "string")
    .add("origin_file", "string")
    .add("origin_id", "long")
    .add("reason", "string")
    .add("content", "string")
)
ARCHIVE_SCHEMA = (
    StructType()
    .add("slug", "string")
    .add("fetch_id", "long")
    .add("url", "string")
    .add("html", "string")
)


class Warehouse:
    """Tables under one root path on storage shared by the cluster. Each table is created on first write.

    - `offers`: the latest version of each offer. `key` and `keep_json` are passed to `OfferTable`.
    - `quarantine`: files, records, pages and links that failed to load, with their rejection reasons.
    - `archive`: crawled pages, one per title slug.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] = OFFER_KEY,
        keep_json: bool = False,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.offers = OfferTable(spark, f"{self.root}/offers", key, keep_json)
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)
        self.archive = self.table("archive", ARCHIVE_SCHEMA)

    @classmethod
    def temporary(cls, spark: SparkSession, **options) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space, which lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), **options)

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", schema, partition_by)

    def link_list(self, name: str = "links") -> LinkList:
        return LinkList(self.spark, f"{self.root}/{name}")
