"""Versioned shop tables with atomic multi-table commits.

An unversioned directory holds one `<table>.parquet` file or directory per table. Publishing never
modifies existing files: it writes changed tables to new directories, then commits a small manifest
(the version file) listing every table's location. Readers use the latest manifest, so multi-table
changes become visible atomically, and one job's output can be used as the next job's input.
"""

from __future__ import annotations

import dataclasses
import json
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import lru_cache, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from haberdash.operators.joins import union_all
from haberdash.session import apply_query_settings
from haberdash.sources.buckets import KEY_RANGE, BucketSpec
from haberdash.sources.schemas import TABLES
from haberdash.sources.storage import Folder, new_scratch_path, generate_unique_name
from haberdash.vocabulary import SHOP_FEED

VERSIONS_DIR = "_versions"
MAX_CONCURRENT_WRITES = 8

_RUN_NAME_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]{32}")


@dataclass(frozen=True)
class Output:
    """A DataFrame to publish, with write settings for layouts other than unpartitioned Parquet.

    Appending with an `edition` replaces any rows previously appended with the same edition.
    `path` specifies a new output directory, overriding the default under the table's directory.
    """

    rows: DataFrame
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    edition: str | None = None
    buckets: BucketSpec | None = None
    path: str | None = None


@dataclass(frozen=True)
class TableSegment:
    """A group of table paths that share a storage layout and are read in a single scan.

    A segment without an explicit schema uses the table's declared schema.
    """

    paths: Sequence[str]
    schema: dict | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    edition: str | None = None
    buckets: BucketSpec | None = None

    @classmethod
    def from_listing(cls, buckets: dict | None = None, **fields) -> TableSegment:
        return cls(**fields, buckets=buckets and BucketSpec(**buckets))


Tables = Mapping[str, DataFrame | Output]
T = TypeVar("T")


def require_explicit_arg(
    name: str, value: T | None, output_dir: str | None, for_trial: T
) -> T:
    """Require a destructive job's argument. Dry runs (no `output_dir`) default to `for_trial`."""
    if value is None and output_dir is not None:
        raise ValueError(f"{name} must be given to publish this change")
    return for_trial if value is None else value


def _table_property(name: str) -> property:
    return property(lambda shop: shop.table(name), doc=f"The `{name}` table.")


@dataclass(frozen=True)
class Shop:
    """A versioned snapshot of a directory's tables. `marks` tracks resumable jobs' progress."""

    spark: SparkSession
    root: str
    version: int
    parts: Mapping[str, Sequence[TableSegment]]
    marks: Mapping[str, object]

    brands = _table_property("brands")
    categories = _table_property("categories")
    users = _table_property("shop_users")
    discount_codes = _table_property("discount_codes")
    products = _table_property("shop_products")
    variant_rows = _table_property("product_variants")
    orders = _table_property("shop_orders")
    lines = _table_property("order_items")
    feedback = _table_property("product_feedback")
    provider_objects = _table_property("provider_objects")
    deliveries = _table_property("payment_events")

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: int | None = None) -> Shop:
        """Open the snapshot at `version` (default: latest). `root` does not have to exist yet."""
        apply_query_settings(spark)
        root_dir = Folder(spark, root)
        existing_names = set(root_dir.names())
        parts = {
            name: [TableSegment([f"{root_dir.uri}/{name}.parquet"])]
            for name in TABLES
            if f"{name}.parquet" in existing_names
        }
        if version is None:
            version = (
                _get_latest_version(spark, root_dir.uri)
                if VERSIONS_DIR in existing_names
                else 0
            )
        if version == 0:
            return cls(spark, root_dir.uri, 0, parts, {})
        manifest = json.loads(root_dir.read_text(_version_file(version)))
        for name, entries in manifest["tables"].items():
            parts[name] = [TableSegment.from_listing(**entry) for entry in entries]
        return cls(spark, root_dir.uri, version, parts, manifest["marks"])

    def __contains__(self, name: str) -> bool:
        return name in self.parts

    def table(self, name: str) -> DataFrame:
        """Read a table. Missing declared columns are read as null, and extra columns are kept."""
        df = self.ranged(name)
        parts = self._parts_of(name)
        return df.drop(KEY_RANGE) if any(part.buckets for part in parts) else df

    def buckets(self, name: str) -> BucketSpec | None:
        """Return the bucket spec shared by all of a table's segments, or None if there is none."""
        bucket_specs = {part.buckets for part in self.parts.get(name, [])}
        return bucket_specs.pop() if len(bucket_specs) == 1 else None

    def ranged(self, name: str) -> DataFrame:
        """Read a table, keeping the `KEY_RANGE` column of bucketed data for partition pruning."""
        return union_all(self._scan(name, part) for part in self._parts_of(name))

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data files and directories."""
        return [path for part in self._parts_of(name) for path in part.paths]

    def split(self, name: str, num_paths: int) -> tuple[Shop, Shop]:
        """Return two snapshots: one with a table's oldest `num_paths` paths, one with the rest."""
        single_path_parts = [
            dataclasses.replace(part, paths=[path])
            for part in self._parts_of(name)
            for path in part.paths
        ]
        older, newer = (
            dataclasses.replace(
                self, parts={**self.parts, name: reduce(_append_segment, subset, [])}
            )
            for subset in (single_path_parts[:num_paths], single_path_parts[num_paths:])
        )
        return older, newer

    def table_or_empty(self, name: str) -> DataFrame:
        """Read a declared table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.table(name)
            if name in self
            else self.spark.createDataFrame([], TABLES[name])
        )

    def requests(self, *kinds: str, feed: str = SHOP_FEED) -> DataFrame:
        """Return the API requests of the given kinds."""
        return self.table(feed).filter(col("kind").isin(*kinds))

    def publish(
        self,
        output_dir: str | None,
        replace: Tables | None = None,
        append: Tables | None = None,
        marks: Mapping[str, object] | None = None,
        verify: Callable[[Shop], None] | None = None,
    ) -> Shop:
        """Commit this snapshot, with the given changes, as the next version in `output_dir`.

        If `output_dir` is this shop's root, a conflicting concurrent commit raises FileExistsError.
        If it is None, a new scratch directory is used. `verify` receives the new snapshot before it
        is visible to readers and can abort the commit by raising. Bucketed tables keep their bucket
        spec unless their data is passed as an `Output`.
        """
        replace, append = replace or {}, append or {}
        target = Folder(self.spark, output_dir or new_scratch_path(self.spark))
        in_place = target.uri == self.root
        version = 1 + (
            self.version if in_place else _get_latest_version(self.spark, target.uri)
        )

        run_name = f"v{version}-{generate_unique_name()}"
        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(_write_segment),
                    (
                        data
                        if isinstance(data, Output)
                        else Output(data, buckets=self.buckets(name))
                    ),
                    f"{target.uri}/{name}/{run_name}",
                )
                for name, data in {**replace, **append}.items()
            }
        parts = dict(self.parts)
        for name, future in futures.items():
            existing_parts = self.parts.get(name, []) if name in append else []
            parts[name] = _append_segment(existing_parts, future.result())

        marks = {**self.marks, **(marks or {})}
        snapshot = Shop(self.spark, target.uri, version, parts, marks)
        if verify:
            verify(snapshot)
        tables = {
            name: [asdict(part) for part in table_parts]
            for name, table_parts in parts.items()
        }
        target.create_text(
            _version_file(version), json.dumps({"tables": tables, "marks": marks})
        )
        return snapshot

    def save(
        self, output_dir: str | None, name: str, data: DataFrame | Output
    ) -> DataFrame:
        """Publish a single table and read it back."""
        return self.publish(output_dir, {name: data}).table(name)

    def superseded_paths(self) -> list[str]:
        """Return directories from earlier or failed runs that this version does not reference.

        They are safe to delete once no reader or shop published elsewhere needs an older version.
        """
        referenced_paths = {path for name in self.parts for path in self.paths(name)}
        written_paths = (
            f"{self.root}/{name}/{run_name}"
            for name in self.parts
            for run_name in Folder(self.spark, f"{self.root}/{name}").names()
            if (match := _RUN_NAME_PATTERN.fullmatch(run_name))
            and int(match[1]) <= self.version
        )
        return sorted(set(written_paths) - referenced_paths)

    def _scan(self, name: str, part: TableSegment) -> DataFrame:
        schema = (
            StructType.fromJson(part.schema)
            if part.schema
            else self._plain_schema(name, part)
        )
        if part.buckets:
            return union_all(
                part.buckets.read(self.spark, path, schema) for path in part.paths
            )
        return self.spark.read.load(
            list(part.paths), part.format, schema, **part.options
        )

    def _plain_schema(self, name: str, part: TableSegment) -> StructType:
        (path,) = part.paths
        return _read_stored_schema(
            self.spark, name, path, Folder(self.spark, path).modified_at()
        )

    def _parts_of(self, name: str) -> Sequence[TableSegment]:
        if name not in self:
            raise LookupError(f"{self.root} has no table {name}")
        return self.parts[name]


@lru_cache(maxsize=256)
def _read_stored_schema(
    spark: SparkSession, name: str, path: str, modified_at: int
) -> StructType:
    """Return the declared schema plus extra file columns. `modified_at` invalidates the cache."""
    declared_schema = StructType.fromDDL(TABLES[name])
    try:
        file_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return declared_schema
    return StructType(
        [
            *declared_schema,
            *(c for c in file_schema if c.name.lower() not in declared_schema.names),
        ]
    )


def _version_file(version: int) -> str:
    return f"{VERSIONS_DIR}/{version:010d}.json"


def _get_latest_version(spark: SparkSession, root: str) -> int:
    names = Folder(spark, f"{root}/{VERSIONS_DIR}").names()
    return max((int(name[:-5]) for name in names if name.endswith(".json")), default=0)


def _write_segment(output: Output, path: str) -> TableSegment:
    path = output.path or path
    schema = output.rows.schema.toNullable().jsonValue()
    if output.buckets:
        output.buckets.write(output.rows, path)
        return TableSegment([path], schema, buckets=output.buckets)
    writer = output.rows.write.format(output.format).options(**output.options)
    writer.partitionBy(*output.partition_by).save(path)
    options = {**output.options, **output.read_options}
    if output.partition_by:
        options["basePath"] = path
    return TableSegment([path], schema, output.format, options, output.edition)


def _append_segment(
    parts: Sequence[TableSegment], added: TableSegment
) -> list[TableSegment]:
    """Append a segment, merging it into the last one if only their paths differ."""
    parts = [
        part for part in parts if added.edition is None or part.edition != added.edition
    ]
    if parts and dataclasses.replace(parts[-1], paths=added.paths) == added:
        return [
            *parts[:-1],
            dataclasses.replace(added, paths=[*parts[-1].paths, *added.paths]),
        ]
    return [*parts, added]
