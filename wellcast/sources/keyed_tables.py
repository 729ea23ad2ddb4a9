"""A merge-on-read table with one row per key, where upsert cost scales with the affected data.

Rows are bucketed by a hash of their key. Each bucket has a base layer, a full snapshot as of some
version, followed by delta layers from later merges. Each version's metadata lists the layers of every
bucket, so a merge reads only the affected buckets and carries the others over by reference.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from wellcast.functions.values import as_category
from wellcast.operators.frames import create_local_df, sort_partition_count
from wellcast.operators.latest import latest_per_key
from wellcast.sources.storage import FileSystemClient
from wellcast.sources.versions import VersionStore

_BUCKET_COLUMN = "key_bucket"
# Sequence number of the write that last inserted or updated the row.
_WRITE_COLUMN = "_write"
_MAX_BUCKETS = 2**17
_BITMAP_WORDS = 2**20


class KeyedTable:
    """A table with about ``bucket_rows`` rows per bucket. A bucket is compacted after ``max_layers`` merges into it.

    Up to ``max_broadcast_keys`` affected keys are broadcast, so their buckets are scanned without a shuffle.
    Above that threshold, a bitmap of key hashes is broadcast instead to prefilter rows before the join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        bucket_rows: int = 1_000_000,
        max_layers: int = 8,
        max_broadcast_keys: int = 4_000_000,
    ):
        self.spark = spark
        self.name = posixpath.basename(path)
        self.versions = VersionStore(spark, path)
        self.key = key
        self.bucket_rows = bucket_rows
        self.max_layers = max_layers
        self.max_broadcast_keys = max_broadcast_keys

    def exists(self) -> bool:
        return self.last_write() > 0

    def last_write(self) -> int:
        """Return the sequence number of the latest write, or 0 if there is none."""
        latest = self.versions.latest()
        return latest.note["write"] if latest else 0

    def read(self) -> DataFrame:
        metadata = self.versions.current().note
        return self._rows(metadata, metadata["layers"]).drop(_WRITE_COLUMN)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, deriving the bucket count from the row count. Keys must be unique."""
        metadata = self._first_note(df.count())
        self._commit(
            df.withColumn(_WRITE_COLUMN, lit(metadata["write"])),
            {**metadata, "schema": df.schema.jsonValue()},
            {},
        )

    def replace_with_join(
        self, df: DataFrame, extra_df: DataFrame, schema: StructType
    ) -> None:
        """Overwrite the table with ``df`` left-joined by key to a narrow ``extra_df``, conformed to ``schema``.

        Both sides are co-partitioned by bucket, so the join and the write share one shuffle.
        """
        n_rows = df.count()
        metadata = {**self._first_note(n_rows), "schema": schema.jsonValue()}
        n_partitions = metadata["n_buckets"] * math.ceil(
            sort_partition_count(self.spark, n_rows, len(schema))
            / metadata["n_buckets"]
        )
        partition_id = pmod(self._hash(), n_partitions).cast("int")
        df, extra_df = (
            side.withColumn("_task", partition_id).repartitionById(
                n_partitions, "_task"
            )
            for side in (df, extra_df)
        )
        joined_df = df.join(
            extra_df.hint("shuffle_hash"), ["_task", self.key], "left"
        ).to(schema)
        self._commit(
            joined_df.withColumn(_WRITE_COLUMN, lit(metadata["write"])),
            metadata,
            {},
            is_dealt=True,
        )

    def merge(
        self, incoming_df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert rows. ``incoming_df`` may contain duplicate keys, but not null keys.

        ``combine`` reduces the existing and incoming rows for each key to one. If its result does not
        depend on row order or duplicates, merges are order-independent, idempotent and safe to retry.
        """
        if not self.exists():
            self.replace(combine(incoming_df))
            return
        metadata = self.versions.current().note
        keys = incoming_df.select(self.key).distinct()
        bucket_key_counts = dict(keys.groupBy(self._bucket(metadata)).count().collect())
        n_keys = sum(bucket_key_counts.values())
        write_id = metadata["write"] + 1
        if n_keys == 0:
            return

        def read_unchanged_rows(buckets: Iterable[str]) -> DataFrame:
            return self._match(self._rows(metadata, buckets), keys, n_keys, "left_anti")

        existing_df = self._match(
            self._rows(metadata, bucket_key_counts), keys, n_keys, "left_semi"
        ).drop(_WRITE_COLUMN)
        merged_df = combine(incoming_df.unionByName(existing_df)).to(existing_df.schema)
        if n_keys > metadata["room"]:
            # Rebucket, since the table may have doubled in size since its bucket count was chosen.
            self.replace(
                read_unchanged_rows(metadata["layers"])
                .drop(_WRITE_COLUMN)
                .unionByName(merged_df)
            )
            return
        to_compact = {
            bucket
            for bucket in bucket_key_counts
            if len(metadata["layers"].get(bucket, ())) > self.max_layers
        }
        output_df = merged_df.withColumn(_WRITE_COLUMN, lit(write_id)).unionByName(
            read_unchanged_rows(to_compact)
        )
        retained = {
            bucket: layers
            for bucket, layers in metadata["layers"].items()
            if bucket not in to_compact
        }
        self._commit(
            output_df,
            {
                **metadata,
                "write": write_id,
                "room": metadata["room"] - n_keys,
                "layers": retained,
            },
            bucket_key_counts,
        )

    def changes_since(self, write_id: int) -> DataFrame:
        """Return the rows written after ``write_id`` with ``sign`` 1, and the rows they replaced with ``sign`` -1.

        Only changed buckets are read, so aggregates over the table can be updated incrementally.
        """
        current = self.versions.current().note
        history = (version.note for version in self.versions.newest_first())
        previous = (
            next(entry for entry in history if entry["write"] == write_id)
            if write_id
            else {**current, "layers": {}}
        )
        added = self._rows(current, _get_changed_buckets(current, previous)).filter(
            col(_WRITE_COLUMN) > write_id
        )
        removed = self._rows(previous, _get_changed_buckets(previous, current))
        removed = self._match(
            removed,
            added.select(self.key),
            added.count() if write_id else 0,
            "left_semi",
        )
        return (
            added.withColumn("sign", lit(1))
            .unionByName(removed.withColumn("sign", lit(-1)))
            .drop(_WRITE_COLUMN)
        )

    def _first_note(self, n_rows: int) -> dict:
        n_buckets = min(max(1, math.ceil(n_rows / self.bucket_rows)), _MAX_BUCKETS)
        remaining_capacity = 2 * max(n_rows, self.bucket_rows) - n_rows
        return {
            "write": self.last_write() + 1,
            "n_buckets": n_buckets,
            "room": remaining_capacity,
            "layers": {},
        }

    def _hash(self) -> Column:
        return xxhash64(as_category(self.key))

    def _bucket(self, metadata: dict) -> Column:
        return (
            pmod(self._hash(), metadata["n_buckets"])
            .cast("string")
            .alias(_BUCKET_COLUMN)
        )

    def _commit(
        self,
        df: DataFrame,
        metadata: dict,
        bucket_key_counts: dict[str, int],
        is_dealt: bool = False,
    ) -> None:
        """Write the rows as a new layer of each affected bucket. ``is_dealt`` skips rebalancing pre-partitioned rows."""
        bucketed_df = df.select("*", self._bucket(metadata))
        if metadata["n_buckets"] > 1 and not is_dealt:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)

        def write_layers(version_dir: str) -> dict:
            bucketed_df.write.parquet(version_dir, partitionBy=_BUCKET_COLUMN)
            names = FileSystemClient(self.spark, version_dir).names_in(version_dir)
            layers = dict(metadata["layers"])
            for bucket in (
                name.partition("=")[2]
                for name in names
                if name.startswith(_BUCKET_COLUMN)
            ):
                layer = {
                    "version": posixpath.basename(version_dir),
                    "merged_keys": bucket_key_counts.get(bucket, 0),
                }
                layers[bucket] = [*layers.get(bucket, ()), layer]
            return {"layers": layers}

        self.versions.commit(metadata, write_layers)

    def _rows(self, metadata: dict, buckets: Iterable[str]) -> DataFrame:
        """Read the given buckets as of one version, applying their delta layers to the base layer."""
        bucket_layers = {
            bucket: metadata["layers"][bucket]
            for bucket in buckets
            if bucket in metadata["layers"]
        }
        base_df = self._scan(
            metadata, [(bucket, layers[0]) for bucket, layers in bucket_layers.items()]
        )
        delta_layers = [
            (bucket, layer)
            for bucket, layers in bucket_layers.items()
            for layer in layers[1:]
        ]
        if not delta_layers:
            return base_df
        delta_df = self._scan(metadata, delta_layers)
        if max(map(len, bucket_layers.values())) > 2:
            delta_df = latest_per_key(delta_df, self.key, [_WRITE_COLUMN])
        n_keys = sum(layer["merged_keys"] for _, layer in delta_layers)
        return self._match(
            base_df, delta_df.select(self.key), n_keys, "left_anti"
        ).unionByName(delta_df)

    def _scan(self, metadata: dict, layers: Collection[tuple[str, dict]]) -> DataFrame:
        schema = (
            StructType.fromJson(metadata["schema"])
            .toNullable()
            .add(_WRITE_COLUMN, "integer")
        )
        paths = [
            f"{self.versions.path}/{layer['version']}/{_BUCKET_COLUMN}={bucket}"
            for bucket, layer in layers
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _match(
        self, df: DataFrame, keys: DataFrame, n_keys: int, how: str
    ) -> DataFrame:
        if n_keys <= self.max_broadcast_keys:
            return df.join(broadcast(keys), self.key, how).select(df.columns)
        word_index = pmod(shiftright(self._hash(), 32), _BITMAP_WORDS).alias("_word")
        bit_mask = call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftrightunsigned(self._hash(), 58).cast("int"),
        )
        bitmap = keys.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
        with_bitmap = df.select("*", word_index).join(
            broadcast(bitmap), "_word", "left"
        )
        may_match = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
        # Use a left join: Spark would push a semi or anti join below the filter and shuffle every row.
        candidates = with_bitmap.filter(may_match).join(
            keys.distinct().withColumn("_found", lit(True)), self.key, "left"
        )
        if how == "left_semi":
            return candidates.filter("_found").select(df.columns)
        return (
            candidates.filter("_found IS NULL")
            .select(df.columns)
            .union(with_bitmap.filter(~may_match).select(df.columns))
        )


def _get_changed_buckets(metadata: dict, other_metadata: dict) -> list[str]:
    return [
        bucket
        for bucket, layers in metadata["layers"].items()
        if other_metadata["layers"].get(bucket) != layers
    ]
