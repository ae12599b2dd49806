"""A paged feed as a partitioned Spark source.

The public feed serves records page by page and evaluates a lower bound on
``updated_on`` itself.  This source behaves the same way over landed Parquet
files, on any storage whose address pyarrow knows (local paths, ``file:``,
``s3:``, ``gs:``, ``hdfs:``).  A page is a row group: each is one input
partition and read once, on an executor.  Pages whose newest version is older
than the ``since`` bound are skipped by their statistics; in the others the
bound is applied before any row reaches Spark.  Rows whose version text the
reader cannot read are passed on, and the exact bound is applied again in
Spark, so the result equals reading everything and filtering with Spark's own
timestamp parsing.

Usage::

    from verlake.sources.paged import read_pages
    df = read_pages(spark, "/landing/feed.parquet", since="2024-03-05")
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from verlake import schemas as S
from verlake.functions import parse as P


@dataclass
class Page(InputPartition):
    """A row group of a file; none if ``row_group`` is negative."""

    file: str
    row_group: int


def _storage(path: str):
    """The file system of ``path``, and the path within it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _pages(path: str, since: str | None) -> list[Page]:
    """The pages of all files under ``path`` that may hold versions from ``since`` on."""
    import pyarrow.dataset as ds

    files, where = _storage(path)
    pages = []
    for fragment in sorted(ds.dataset(where, format="parquet", filesystem=files).get_fragments(), key=lambda f: f.path):
        for group in fragment.row_groups:
            bounds = (group.statistics or {}).get(S.VERSION)
            # Dates written year first compare as text; a page with any other text is read.
            if since is None or not bounds or bounds["min"] < "1" or bounds["max"][:10] >= since[:10]:
                pages.append(Page(fragment.path, group.id))
    return pages or [Page("", -1)]


_COMPARE = {
    "GreaterThanOrEqual": "greater_equal",
    "GreaterThan": "greater",
    "LessThan": "less",
    "LessThanOrEqual": "less_equal",
    "EqualTo": "equal",
}


def _read_page(path: str, partition: Page, since, text_bounds):
    import pandas as pd
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    if partition.row_group < 0:
        return
    names = [f.name for f in S.LANDED_RECORD.fields]
    t = pq.ParquetFile(partition.file, filesystem=_storage(path)[0]).read_row_group(partition.row_group, columns=names)
    if since is not None:
        text = t.column("updated_on").to_pandas()
        parsed = pd.to_datetime(text, format="ISO8601", errors="coerce")
        keep = (parsed >= pd.Timestamp(since)) | (parsed.isna() & text.notna())
        t = t.filter(pa.array(keep.to_numpy()))
    for col, kind, value in text_bounds:
        cmp = getattr(pc, _COMPARE[kind])
        t = t.filter(pc.fill_null(cmp(t.column(col), pa.scalar(value, pa.string())), False))
    if t.column("pulled_at").type != pa.timestamp("us"):
        t = t.set_column(names.index("pulled_at"), "pulled_at", pc.cast(t.column("pulled_at"), pa.timestamp("us")))
    yield from t.to_batches()


_PUSHABLE = ("GreaterThanOrEqual", "GreaterThan", "LessThan", "LessThanOrEqual", "EqualTo")


class FeedPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.since = options.get("since")
        self.text_bounds: list[tuple[str, str, str]] = []

    def partitions(self):
        return _pages(self.path, self.since)

    def read(self, partition: Page):
        yield from _read_page(self.path, partition, self.since, self.text_bounds)


class FeedPagesPushdownReader(FeedPagesReader):
    """The reader that also takes pushed comparisons (option ``pushdown=true``)."""

    def pushFilters(self, filters):
        """Take comparisons of a text column with a text value; return the rest.

        Text columns compare as text in Spark, so evaluating the same
        comparison on each page keeps the result exact while rows outside the
        bound never leave the page.  Requires
        ``spark.sql.python.filterPushdown.enabled``.
        """
        names = {f.name for f in S.LANDED_RECORD.fields if f.dataType.typeName() == "string"}
        for f in filters:
            kind = type(f).__name__
            col = f.attribute[0] if getattr(f, "attribute", None) and len(f.attribute) == 1 else None
            if kind in _PUSHABLE and col in names and isinstance(getattr(f, "value", None), str):
                self.text_bounds.append((col, kind, f.value))
            else:
                yield f


class FeedPagesSource(DataSource):
    """``spark.read.format("feed_pages")``: options ``path`` and ``since``.

    With ``pushdown=true`` (and ``spark.sql.python.filterPushdown.enabled``
    set) comparisons of text columns with text values are evaluated in each
    page.
    """

    @classmethod
    def name(cls) -> str:
        return "feed_pages"

    def schema(self):
        return S.LANDED_RECORD

    def reader(self, schema):
        if str(self.options.get("pushdown", "false")).lower() == "true":
            return FeedPagesPushdownReader(self.options)
        return FeedPagesReader(self.options)


def register(spark: SparkSession) -> None:
    from verlake.session import ship_package

    ship_package(spark)
    spark.dataSource.register(FeedPagesSource)


def read_pages(spark: SparkSession, path: str, since=None) -> DataFrame:
    """Read landed feed pages, one partition per page, bound applied at the source."""
    register(spark)
    r = spark.read.format("feed_pages").option("path", path)
    if since is not None:
        r = r.option("since", str(since))
    df = r.load()
    if since is not None:
        df = df.where(P.to_timestamp("updated_on") >= P.ts_literal(since))
    return df
