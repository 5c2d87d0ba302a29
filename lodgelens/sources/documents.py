"""Read and write whole files, with one DataFrame row per file."""

from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgelens.runtime.folders import Folder

BYTES_PER_BATCH = 64 * 2**30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_MAX_FILE_NAME_LENGTH = 200


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and UTF-8 ``content`` of every file under ``path``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return _as_documents(files)


def watch_folder(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from files arriving under ``path``, in size-limited micro-batches."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH
    )
    return reader.load(path, file_format, schema)


def watch_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream files arriving under ``path``, with the same schema as ``read_files``."""
    return _as_documents(watch_folder(spark, path, "binaryFile", _BINARY_FILE_SCHEMA))


def write_files(documents: DataFrame, path: str) -> None:
    """Write each row's ``content`` byte for byte to a separate file in the new folder ``path``.

    Tasks write through Arrow because Spark's text writer appends a newline. ``file_name`` must be
    unique, and is percent-encoded to prevent path traversal and hidden files. An optional
    ``folder`` column specifies a subfolder. Task retries are idempotent.
    """
    root = Folder(documents.sparkSession, path).require_unused().create()
    scheme, _, location = str(root).partition(":")

    # Nested functions are pickled by value, so executors do not need this package installed.
    def sanitize_file_name(name: str) -> str:
        encoded = quote(name, safe="") or "%"
        if encoded[0] in "._":
            encoded = f"%{ord(encoded[0]):X}{encoded[1:]}"
        return (
            encoded
            if len(encoded) <= _MAX_FILE_NAME_LENGTH
            else sha256(name.encode()).hexdigest()
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if scheme == "file":
            fs = arrow_fs.LocalFileSystem()
            base_path = location
        else:
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}"
            fs, base_path = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for document in batch.to_pylist():
                folder = (
                    f"{base_path}/{document['folder']}"
                    if "folder" in document
                    else base_path
                )
                fs.create_dir(folder)
                file_path = f"{folder}/{sanitize_file_name(document['file_name'])}"
                with fs.open_output_stream(file_path, compression=None) as file:
                    file.write(document["content"].encode())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    documents.mapInArrow(write_partition, "n_files long").agg(F.sum("n_files")).first()


def _as_documents(files: DataFrame) -> DataFrame:
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").cast("string").alias("content"),
    )
