"""File utilities built on the Hadoop FileSystem API, so local, HDFS and object store paths all work the same way."""

from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Transfer the paths from the JVM as one string. Fetching them individually takes three Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = get_file_system(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders. An empty marker can never be partially written."""
    fs, hadoop_path = get_file_system(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = get_file_system(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = get_file_system(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that Spark would read at or under a path."""
    return sorted(map(unquote, _read_file_listing(spark, path).inputFiles()))


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file, decompressing it if needed."""
    fs, hadoop_path = get_file_system(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(count))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint_file_metadata(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the data files at or under a path, without opening them."""
    file_hash = xxhash64("path", "length", "modificationTime")
    return f"{(_read_file_listing(spark, path).agg(bit_xor(file_hash)).first()[0] or 0) % 2**64:016x}"


def get_file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _read_file_listing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)
