"""Read and write device registry files: JSON objects that map each IP address to its subscriber and device."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    from_json,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    to_json,
    xxhash64,
)
from pyspark.sql.types import MapType

from wiretone.plans.sizing import estimated_bytes
from wiretone.schemas import SUBSCRIBERS, TEXT, struct
from wiretone.sources.files import Folder
from wiretone.sources.json_objects import read_object_chunks
from wiretone.sources.tables import empty_dataframe

log = logging.getLogger(__name__)

REGISTRY_FILE = MapType(TEXT, struct(subscriber=TEXT, machineId=TEXT, mac=TEXT))
MAX_WHOLE_FILE_BYTES = 16 * 1024**2

_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def read_registry(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Load a registry file, or a folder of them, as one row per IP address.

    A missing path returns an empty registry, so that traffic is still counted as unattributed. Invalid JSON fails
    the job. Addresses are deduplicated by keeping the last entry, ordered by file name and position in the file.

    Uncompressed files larger than `whole_file_bytes` are read in parallel chunks, with the same result.
    """
    if not Folder(spark, path).exists():
        log.warning("No registry at %s: all traffic will be unattributed", path)
        return empty_dataframe(spark, SUBSCRIBERS)
    files_df = spark.read.text(str(path), wholetext=True)
    should_split = (col("_metadata.file_size") > whole_file_bytes) & ~col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    chunks_df = files_df.filter(~should_split).select(
        col("_metadata.file_path").alias("file"), lit(0).alias("part"), "value"
    )
    if estimated_bytes(files_df) > whole_file_bytes:
        chunks_df = chunks_df.union(read_object_chunks(spark, path, should_split))
    members = posexplode(from_json("value", REGISTRY_FILE, {"mode": "FAILFAST"})).alias(
        "place", "ip", "device"
    )
    entries_df = chunks_df.select("file", "part", members).filter(
        (col("part") == 0) | (col("place") > 0)
    )
    devices_df = entries_df.groupBy("ip").agg(
        max_by("device", F.struct("file", "part", "place")).alias("device")
    )
    return devices_df.select(
        "ip",
        "device.subscriber",
        col("device.machineId").alias("machine_id"),
        "device.mac",
    )


def write_registry(
    subscribers: DataFrame, path: str, devices_per_file: int = 20_000
) -> str:
    """Export a subscribers table to a new folder of registry files, each small enough to be read by one task."""
    num_files = max(1, math.ceil(subscribers.count() / devices_per_file))
    device = F.struct("subscriber", col("machine_id").alias("machineId"), "mac")
    device_json = to_json(create_map("ip", device), {"ignoreNullFields": "true"})
    entry = device_json.substr(lit(2), length(device_json) - 2)
    entries = concat_ws(",\n  ", sort_array(collect_list(entry)))
    grouped_by_file = subscribers.groupBy(
        pmod(xxhash64("ip"), lit(num_files)).alias("file")
    )
    json_df = grouped_by_file.agg(
        concat(lit("{\n  "), entries, lit("\n}")).alias("value")
    )
    json_df.select("value").write.option("maxRecordsPerFile", 1).text(str(path))
    return str(path)
