"""The set of snapshot tables, either derived lazily from the raw sources or read from a published snapshot.

Jobs take an :class:`EvidenceTables` and never care which of the two it
is: derived tables give one Catalyst plan from the raw scans (column
pruning and filter pushdown reach the Parquet readers), opened tables read
the Parquet written by the snapshot build.
"""

from __future__ import annotations

from functools import cached_property
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcheck.plans import build
from shelfcheck.sources import upload
from shelfcheck.sources.files import hand_over
from shelfcheck.sources.raw import Sources

# Tables a snapshot build writes, by folder name. product_source and price_rows
# are the projected sources with their canonical codes, persisted first so that
# every later filter on the code is a Parquet pushdown. With recall_records they also
# let a later refresh decide again about any key.
SNAPSHOT_TABLES = (
    "product_source",
    "price_rows",
    "recall_records",
    "products",
    "prices",
    "locations",
    "notices",
    "recall_links",
    "recall_rejected",
    "recall_product_review",
    "catalogue",
)


# The build report written beside a snapshot's tables.
REPORT_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("built_at", T.TimestampType()),
    T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
    T.StructField("sources", T.ArrayType(T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("retrieved_at", T.TimestampType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("etag", T.StringType()),
    ]))),
    T.StructField("checks", T.MapType(T.StringType(), T.BooleanType())),
    T.StructField("build_seconds", T.DoubleType()),
])


class EvidenceTables:
    """Lazily derived snapshot tables over one set of raw sources.

    With ``brief``, products, prices and the catalogue hold only what reports need of them
    (PRODUCT_FACTS and PRICE_FACTS), so that much less is sorted and shuffled.
    """

    def __init__(self, sources: Sources | None, brief: bool = False):
        self.sources = sources
        self.brief = brief

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "EvidenceTables":
        return cls(Sources.read(spark, source_dir))

    # raw pass-through
    @property
    def category_labels(self) -> DataFrame:
        return self.sources.category_labels

    @property
    def source_manifests(self) -> DataFrame:
        return self.sources.source_manifests

    @property
    def supplier_files(self) -> DataFrame:
        return self.sources.supplier_files

    @cached_property
    def upload_rows(self) -> DataFrame:
        return upload.upload_rows(upload.parsed_files(self.supplier_files))

    # products
    @cached_property
    def product_source(self) -> DataFrame:
        return build.product_source(self.sources.product_records)

    @cached_property
    def products(self) -> DataFrame:
        return build.products_latest(self.product_source, build.PRODUCT_FACTS if self.brief else build.PRODUCT_COLUMNS)

    # prices
    @cached_property
    def price_rows(self) -> DataFrame:
        return build.price_rows(self.sources.price_observations)

    @cached_property
    def price_source(self) -> DataFrame:
        return build.price_source(self.sources.price_observations)

    @cached_property
    def prices(self) -> DataFrame:
        return build.prices_accepted(self.price_rows, build.PRICE_FACTS if self.brief else build.PRICE_COLUMNS)

    @cached_property
    def locations(self) -> DataFrame:
        return build.locations_latest(build.prices_accepted(self.price_rows) if self.brief else self.prices)

    @cached_property
    def price_counts(self) -> DataFrame:
        return build.price_counts_by_code(self.prices)

    # recalls
    @cached_property
    def recall_records(self) -> DataFrame:
        return self.sources.recall_notices

    @cached_property
    def notices_flattened(self) -> DataFrame:
        return build.notices_flattened(self.sources.recall_notices)

    @cached_property
    def notices(self) -> DataFrame:
        return build.notices_latest(self.notices_flattened)

    @cached_property
    def recall_blocks(self) -> DataFrame:
        return build.recall_blocks(self.sources.recall_notices)

    @cached_property
    def recall_links(self) -> DataFrame:
        return build.recall_links(self.recall_blocks, self.notices)

    @cached_property
    def recall_rejected(self) -> DataFrame:
        return build.recall_rejected(self.recall_blocks, self.notices)

    @cached_property
    def recall_product_review(self) -> DataFrame:
        return build.description_conflict_flags(self.recall_links, self.notices, self.products)

    @cached_property
    def recall_counts(self) -> DataFrame:
        return build.recall_counts_by_code(self.recall_product_review)

    @cached_property
    def notices_by_code(self) -> DataFrame:
        return build.notices_by_code(self.recall_links, self.notices)

    # catalogue
    @cached_property
    def catalogue(self) -> DataFrame:
        return build.catalogue(self.products, self.price_counts, self.recall_counts)

    @cached_property
    def priced_products(self) -> DataFrame:
        """gtin and price_count of the products that have price evidence."""
        return self.price_counts.select("gtin", "price_count").join(self.products.select("gtin"), "gtin", "left_semi")


class PublishedTables(EvidenceTables):
    """Snapshot tables read back from a published snapshot directory.

    Each written table is opened on first use. Tables derived only from the
    raw sources (notices_flattened, recall blocks) are still available when
    the sources are given.
    """

    def __init__(self, spark: SparkSession, snapshot_path: str, sources: Sources | None = None):
        super().__init__(sources)
        self.spark = spark
        self.path = snapshot_path.rstrip("/")

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    @cached_property
    def price_source(self) -> DataFrame:
        return self.price_rows.select(*build.PRICE_COLUMNS)

    @cached_property
    def priced_products(self) -> DataFrame:
        return self.catalogue.where("price_count > 0").select("gtin", "price_count")

    @property
    def build_report(self) -> DataFrame:
        """The one-row report written beside the tables."""
        return self.spark.read.schema(REPORT_SCHEMA).json(f"{self.path}/_report")


class WrittenTables(EvidenceTables):
    """Tables derived from the sources as they are now; those in ``stored`` are written once, when first used.

    For jobs that read a table in several Spark jobs: it is derived once, and later
    steps start from its files below ``folder``. Within one Spark job, a table that is
    used twice needs no copy: its uses share one shuffle.
    """

    def __init__(
        self, spark: SparkSession, sources: Sources, folder: str, stored: tuple[str, ...] = SNAPSHOT_TABLES, brief: bool = False
    ):
        super().__init__(sources, brief)
        self.spark = spark
        self.folder = folder
        self.stored = stored
        self.writing = RLock()

    @cached_property
    def price_source(self) -> DataFrame:
        return self.price_rows.select(*build.PRICE_COLUMNS)


def _derived(name: str) -> cached_property:
    derive = getattr(EvidenceTables, name).func

    def table(self: WrittenTables) -> DataFrame:
        if name not in self.stored:
            return derive(self)
        with self.writing:  # steps that run side by side must not write a table twice
            if name not in self.__dict__:
                self.__dict__[name] = hand_over(self.spark, derive(self), f"{self.folder}/{name}")
            return self.__dict__[name]

    prop = cached_property(table)
    prop.__set_name__(WrittenTables, name)
    return prop


def _written(name: str) -> cached_property:
    prop = cached_property(lambda self: self._open(name))
    prop.__set_name__(PublishedTables, name)
    return prop


for _name in SNAPSHOT_TABLES:
    setattr(PublishedTables, _name, _written(_name))
    setattr(WrittenTables, _name, _derived(_name))
setattr(WrittenTables, "upload_rows", _derived("upload_rows"))
