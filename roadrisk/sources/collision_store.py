"""Versioned collision table with merge-on-read of pending records."""

import uuid
from collections.abc import Collection, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.crashes import crash_date
from roadrisk.functions.numbers import is_finite
from roadrisk.operators.collision_records import RECORD_FIELDS
from roadrisk.operators.columns import conform_columns
from roadrisk.operators.date_ranges import DateLike
from roadrisk.operators.upsert import MERGE_KEY, STORED_FIELDS, upsert_collisions
from roadrisk.schemas import COLLISION_FIELDS, to_schema_ddl
from roadrisk.sources import filesystem
from roadrisk.sources.documents import read_json, write_json
from roadrisk.sources.tables import (
    empty_table,
    read_table,
    split_by_outcome,
    write_files,
    write_by_outcome,
)
from roadrisk.sources.versions import VersionedFolder, get_version_name

# A version contains only the year partitions it rewrote. This manifest lists the earlier versions holding the rest.
_RETAINED_YEARS_FILE = "_kept_years.json"

Year = int | None


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds. ``None`` leaves that side unbounded."""

    south: float | None = None
    north: float | None = None
    west: float | None = None
    east: float | None = None


def _in_years(years: Collection[Year]) -> Column:
    year_col = F.col("crash_year")
    return year_col.isin([year for year in years if year is not None]) | (
        year_col.isNull() & F.lit(None in years)
    )


def _with_crash_year(collisions: DataFrame) -> DataFrame:
    return collisions.withColumn("crash_year", F.year(crash_date(F.col("crash_date"))))


def _resolve_seed(spark: SparkSession, root: str, seed: str | None) -> str | None:
    """Return the seed table path. The first one supplied is persisted, so readers need not specify it."""
    metadata_path = f"{root}/seed.json"
    if filesystem.exists(spark, metadata_path):
        return read_json(spark, metadata_path)["table"]
    if seed:
        filesystem.require_exists(spark, seed)
        write_json(spark, metadata_path, {"table": seed})
    return seed


class CollisionStore:
    """Stores compacted collisions in ``<root>/table`` and each load's records in ``<root>/records``.

    Adding records writes only those records, which are visible to the next :meth:`read`; :meth:`compact`
    rewrites the affected year partitions. Until the first table version exists, the base data comes from
    ``seed``, an existing Parquet table that is never modified. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root
        self._seed = _resolve_seed(spark, root, seed)
        self._table = VersionedFolder(spark, f"{root}/table", keep=2)

    def _read(self, path: str | None, fields: Mapping[str, str]) -> DataFrame:
        if path is None:
            return empty_table(self.spark, to_schema_ddl(fields))
        return read_table(self.spark, path, to_schema_ddl(fields)).select(*fields)

    def _records_folder(self, version: str | None) -> str:
        return f"{self.root}/records/on_top_of={get_version_name(version) if version else 'seed'}"

    def _read_records(self, folder: str) -> DataFrame:
        folder_exists = filesystem.exists(self.spark, folder)
        return self._read(
            folder if folder_exists else None, {**RECORD_FIELDS, "outcome": "string"}
        )

    def _write_records(self, records: DataFrame, version: str | None) -> DataFrame:
        return write_by_outcome(
            records, f"{self._records_folder(version)}/load=id-{uuid.uuid4().hex}"
        )

    def _years_by_version(self, version: str) -> dict[str, list[Year]]:
        """Map version names to the year partitions they hold as of ``version``. Undated collisions use ``None``."""
        years = (
            name.partition("=")[2]
            for name in filesystem.list_names(self.spark, version, "crash_year=*")
        )
        manifest_path = f"{version}/{_RETAINED_YEARS_FILE}"
        retained = (
            read_json(self.spark, manifest_path)
            if filesystem.exists(self.spark, manifest_path)
            else {}
        )
        return retained | {
            get_version_name(version): [
                int(year) if year.isdigit() else None for year in years
            ]
        }

    def _compacted(self, version: str | None) -> DataFrame:
        if version is None:
            return _with_crash_year(self._read(self._seed, STORED_FIELDS))
        version_dfs = (
            self._read(
                f"{self._table.root}/{name}", {**STORED_FIELDS, "crash_year": "int"}
            ).where(_in_years(years))
            for name, years in self._years_by_version(version).items()
        )
        return reduce(DataFrame.union, version_dfs)

    def _pending(self, version: str | None) -> DataFrame | None:
        folder = self._records_folder(version)
        return (
            split_by_outcome(self._read_records(folder)).accepted
            if filesystem.exists(self.spark, folder)
            else None
        )

    def _write_table(
        self,
        collisions: DataFrame,
        retained_years: Mapping[str, list[Year]] | None = None,
    ) -> None:
        """Write a new version, partitioned by year and sorted by borough, ~1 km latitude band and longitude."""
        # Unlike repartition, rebalance splits a skewed (year, borough) partition across tasks.
        rebalanced = _with_crash_year(collisions).hint(
            "rebalance", "crash_year", "borough"
        )
        sort_keys = ["borough", F.floor(F.col("latitude") * 100), "longitude"]
        previous_version = self._table.current()
        self._table.in_use = set(
            self._years_by_version(previous_version) if previous_version else ()
        )
        with self._table.new_version() as folder:
            write_files(rebalanced, folder, ["crash_year"], sort_keys)
            if retained_years:
                write_json(
                    self.spark, f"{folder}/{_RETAINED_YEARS_FILE}", retained_years
                )

    def read(self) -> DataFrame:
        """Return one row per collision with the 24 collision fields, ``extras``, ``supplied_by`` and ``crash_year``.

        In a compacted store, filters on year, borough and coordinates skip most of the data.
        """
        version = self._table.current()
        stored = self._compacted(version)
        pending = self._pending(version)
        return (
            stored
            if pending is None
            else _with_crash_year(upsert_collisions(stored, pending))
        )

    def lookup(
        self,
        start: DateLike = None,
        end: DateLike = None,
        borough: str | None = None,
        box: BoundingBox = BoundingBox(),
        ids: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the 24 collision fields for rows matching all the given filters. Bounds are inclusive.

        Each filter is also applied to an untransformed column to allow partition pruning and predicate pushdown.
        """
        date_str = F.col("crash_date")
        date = crash_date(F.col("crash_date"))
        year = F.col("crash_year")
        conditions = []
        if start is not None:
            lower = F.lit(start).cast("date")
            conditions += [
                year >= F.year(lower),
                date_str >= lower.cast("string"),
                date >= lower,
            ]
        if end is not None:
            upper = F.lit(end).cast("date")
            # 'U' sorts after the 'T' time separator, so the bound includes any time on the end date.
            conditions += [
                year <= F.year(upper),
                date_str < F.concat(upper.cast("string"), F.lit("U")),
                date <= upper,
            ]
        if borough is not None:
            conditions.append(F.col("borough") == borough)
        for coord, low, high in (
            (F.col("latitude"), box.south, box.north),
            (F.col("longitude"), box.west, box.east),
        ):
            if low is not None:
                conditions += [coord >= low, is_finite(coord)]
            if high is not None:
                conditions += [coord <= high, is_finite(coord)]
        if ids is not None:
            conditions.append(F.col(MERGE_KEY).isin(list(ids)))
        return reduce(DataFrame.where, conditions, self.read()).select(
            *COLLISION_FIELDS
        )

    def rejected(self) -> DataFrame:
        """Return the distinct rejected pages and records with their rejection reason and raw text."""
        rejected = split_by_outcome(self._read_records(f"{self.root}/records")).rejected
        return rejected.select("page_id", "position", "reason", "raw").distinct()

    def add(self, records: DataFrame) -> DataFrame:
        """Append normalized records, quarantining rejected ones, and return all records as written."""
        return self._write_records(records, self._table.current())

    def compact(self) -> None:
        """Upsert pending records into the table, rewriting only the year partitions of their old and new rows.

        Only ids are read from the other partitions. The first compaction writes out the entire seed table.
        """
        version = self._table.current()
        if version is None:
            self._write_table(self.read())
        elif (pending := self._pending(version)) is not None:
            stored = self._compacted(version)
            matched = stored.join(pending, MERGE_KEY, "left_semi")
            years_df = matched.select("crash_year").union(
                _with_crash_year(upsert_collisions(matched, pending)).select(
                    "crash_year"
                )
            )
            affected = {row.crash_year for row in years_df.distinct().collect()}
            manifest = self._years_by_version(version).items()
            retained = {
                name: rest
                for name, years in manifest
                if (rest := [y for y in years if y not in affected])
            }
            self._write_table(
                upsert_collisions(stored.where(_in_years(affected)), pending), retained
            )

    def rebuild(self, records: DataFrame) -> DataFrame:
        """Load records like :meth:`add`, but replace all existing collisions (full refresh)."""
        written = self._write_records(records, "nothing")
        self._write_table(
            upsert_collisions(
                self._read(None, STORED_FIELDS), split_by_outcome(written).accepted
            )
        )
        return written


def read_collisions(
    spark: SparkSession, path: str, limit: int | None = None
) -> DataFrame:
    """Read the 24 collision fields from a :class:`CollisionStore` or a plain Parquet table.

    A plain table may omit fields or store numbers as strings; unparseable values become null.
    ``limit`` is intended for trial runs.
    """
    is_store = any(
        filesystem.exists(spark, f"{path}/{subfolder}")
        for subfolder in ("records", "table")
    )
    collisions = (
        CollisionStore(spark, path).read() if is_store else read_table(spark, path)
    )
    conformed = conform_columns(collisions, COLLISION_FIELDS, required=["collision_id"])
    return conformed if limit is None else conformed.limit(limit)
