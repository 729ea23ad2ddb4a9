from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from wellcast.operators.frames import create_local_df
from wellcast.operators.latest import latest_per_key
from wellcast.sources.keyed_tables import KeyedTable

TABLE_SCHEMA = "k int, at int"


def make_keyed_table(spark, table_dir, n_keys, **options):
    table = KeyedTable(spark, str(table_dir), "k", **options)
    table.replace(
        create_local_df(spark, [(key, 0) for key in range(n_keys)], TABLE_SCHEMA)
    )
    return table


def merge(table, updates):
    table.merge(
        create_local_df(table.spark, updates, TABLE_SCHEMA),
        lambda df: latest_per_key(df, "k", ["at"]),
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_merge_writes_only_affected_rows_until_bucket_compaction(
    spark, tmp_path, max_broadcast_keys
):
    table = make_keyed_table(
        spark, tmp_path, 50, max_layers=2, max_broadcast_keys=max_broadcast_keys
    )
    expected = dict.fromkeys(range(50), 0)
    written_counts = []
    for updates in [[(1, 5), (1, 3), (60, 1)], [(1, 4), (2, 1)], [(60, 2)], [(3, 9)]]:
        merge(table, updates)
        for key, timestamp in updates:
            expected[key] = max(timestamp, expected.get(key, timestamp))
        assert_same_rows(table.read().collect(), list(expected.items()))
        written_counts.append(spark.read.parquet(table.versions.current().path).count())
    assert written_counts == [2, 2, 51, 1]


def test_single_key_merge_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, 200, bucket_rows=20, max_layers=1)
    base_path = Path(table.versions.current().path)
    bucket_by_key = dict(
        spark.read.parquet(str(base_path)).select("k", "key_bucket").collect()
    )
    target_dir = f"key_bucket={bucket_by_key[7]}"
    other_files = {
        path: path.read_bytes()
        for path in base_path.glob("*/*.parquet")
        if path.parent.name != target_dir
    }
    assert len(other_files) >= 9
    # Deliberately corrupt the other buckets so that reading any of them fails.
    for path in other_files:
        path.write_bytes(b"not a table")

    for timestamp, n_written in [
        (1, 1),
        (2, Counter(bucket_by_key.values())[bucket_by_key[7]]),
    ]:
        merge(table, [(7, timestamp)])
        version_path = Path(table.versions.current().path)
        assert [path.name for path in version_path.glob("key_bucket=*")] == [target_dir]
        assert spark.read.parquet(str(version_path)).count() == n_written
    assert_same_rows(table.changes_since(1).collect(), [(7, 0, -1), (7, 2, 1)])

    for path, content in other_files.items():
        path.write_bytes(content)
    assert dict(table.read().collect()) == dict.fromkeys(range(200), 0) | {7: 2}


def test_growing_table_is_rebucketed_and_change_feed_stays_consistent(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, 10, bucket_rows=10)
    row_counts = Counter(table.read().collect())
    merge(table, [(key, 1) for key in range(5, 12)])
    merge(table, [(key, 2) for key in range(8, 50)])
    assert table.versions.current().note["n_buckets"] == 5
    for key, timestamp, sign in table.changes_since(1).collect():
        row_counts[key, timestamp] += sign
    expected = Counter((key, (key >= 5) + (key >= 8)) for key in range(50))
    assert row_counts == Counter(table.read().collect()) == expected
    assert table.changes_since(table.last_write()).count() == 0


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def make_incompressible_rows(spark):
    """Return 2,000 nearly incompressible rows of about 1 KB each."""
    hash_exprs = ", ".join(
        f"sha2(string(8 * id + {offset}), 512)" for offset in range(8)
    )
    return spark.range(0, 2000, 1, 2).selectExpr(
        "int(id) AS k", f"concat({hash_exprs}) AS text"
    )


def test_replace_with_join_shuffles_rows_once(spark, tmp_path):
    left_df = make_incompressible_rows(spark)
    right_df = spark.range(1000, 2500, 1, 2).selectExpr(
        "int(id) AS k", "int(id % 7) AS at"
    )
    table = KeyedTable(spark, str(tmp_path), "k", bucket_rows=500)
    bytes_before = get_shuffle_write_bytes(spark)
    table.replace_with_join(
        left_df, right_df, StructType.fromDDL("k int, text string, at int")
    )
    assert 1_500_000 < get_shuffle_write_bytes(spark) - bytes_before < 3_000_000
    assert (
        len(list(Path(table.versions.current().path).glob("key_bucket=*/*.parquet")))
        == 4
    )
    assert_same_rows(
        table.read().collect(), left_df.join(right_df, "k", "left").collect()
    )


def test_non_broadcast_merge_does_not_shuffle_unaffected_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(session, str(tmp_path), "k", max_broadcast_keys=0)
    table.replace(make_incompressible_rows(session))
    bytes_before = get_shuffle_write_bytes(spark)
    updates_df = create_local_df(session, [(5, "z"), (9000, "z")], "k int, text string")
    table.merge(updates_df, lambda df: latest_per_key(df, "k", ["text"]))
    assert dict(table.read().collect()) == dict(
        make_incompressible_rows(session).collect()
    ) | {5: "z", 9000: "z"}
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 100_000
