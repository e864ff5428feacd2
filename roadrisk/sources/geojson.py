"""Read map layers from GeoJSON files."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.sources import filesystem
from roadrisk.workspace import materialize, scratch_folder, add_package_to_worker_path

# File extensions for a single FeatureCollection and for newline-delimited features.
COLLECTION_SUFFIXES = ("geojson", "json")
LINE_SUFFIXES = ("geojsonl", "ndjson")

_MAX_FILE_BYTES = 1 << 42
_CHARACTERS_PER_BATCH = 1 << 22

# Matches a JSON string (possibly truncated at the end of the buffer), a brace or a colon.
_TOKEN = re.compile(r'"[^"\\]*+(?:\\.[^"\\]*+)*+("?)|[{}:]', re.DOTALL)


def is_geojson(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a GeoJSON file or a folder containing GeoJSON files."""
    return filesystem.has_suffix(spark, path, COLLECTION_SUFFIXES + LINE_SUFFIXES)


def read_geo_layer(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read one row per feature: a surrogate id in column ``key``, its original ``source_id`` and its ``feature`` JSON.

    Ids are assigned by file and position, so duplicate features or source ids remain distinct. A FeatureCollection
    streams through one task, one feature at a time; newline-delimited files are split across tasks. The unparsed
    remainder of a malformed collection becomes an extra row, which the layer's parser then rejects.
    """
    filesystem.require_exists(spark, path)
    lines = spark.read.text(path, pathGlobFilter=_names(LINE_SUFFIXES)).where(
        F.trim("value") != ""
    )
    features = lines.toDF("feature")
    if filesystem.has_suffix(spark, path, COLLECTION_SUFFIXES):
        features = features.union(_read_collections(spark, path))
    source_id = F.get_json_object("feature", "$.id").alias("source_id")
    return materialize(
        features.select(
            F.monotonically_increasing_id().alias(key), source_id, "feature"
        ),
        "features",
    )


def _names(suffixes: Iterable[str]) -> str:
    return "*.{" + ",".join(suffixes) + "}"


def _read_collections(spark: SparkSession, path: str) -> DataFrame:
    # Text file splitting can only be disabled through session config, so use a separate session.
    session = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{setting}", _MAX_FILE_BYTES)
    add_package_to_worker_path(spark)
    staging = filesystem.ManagedFolder(spark, scratch_folder(spark, "collections"))
    staging.remove_at_exit()
    chunks = session.read.text(
        path, lineSep="{", pathGlobFilter=_names(COLLECTION_SUFFIXES)
    )
    features = chunks.select("_metadata.file_path", "value").mapInArrow(
        _split_files, "feature string"
    )
    features.write.mode("append").parquet(staging.path)
    return spark.read.schema(features.schema).parquet(staging.path)


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    features, char_count = [], 0
    for _, file_rows in groupby(rows, itemgetter(0)):
        for feature in split_collection(
            "{" * bool(index) + chunk for index, (_, chunk) in enumerate(file_rows)
        ):
            features.append(feature)
            if (char_count := char_count + len(feature)) > _CHARACTERS_PER_BATCH:
                yield pa.record_batch({"feature": features})
                features, char_count = [], 0
    if features:
        yield pa.record_batch({"feature": features})


def split_collection(chunks: Iterable[str]) -> Iterator[str]:
    """Yield each object under ``features`` from chunked JSON text, buffering one feature at a time.

    If the input is truncated or has no ``features`` key, the unparsed remainder is yielded last.
    """
    buffer = ""
    offset = 0
    depth = 0
    last_string = None
    current_key = None
    has_features = False
    for chunk in chunks:
        buffer += chunk
        while (token := _TOKEN.search(buffer, offset)) and token[1] != "":
            offset = token.end()
            if token[0] == "{":
                depth += 1
                if depth == 2:
                    buffer, offset = buffer[token.start() :], 1
            elif token[0] == "}":
                depth -= 1
                if depth == 1:
                    if current_key == '"features"':
                        yield buffer[:offset]
                    buffer, offset = buffer[offset:], 0
            elif token[0] != ":":
                last_string = token[0]
            elif depth == 1:
                current_key = last_string
                has_features = has_features or last_string == '"features"'
    if depth or not has_features:
        yield buffer
