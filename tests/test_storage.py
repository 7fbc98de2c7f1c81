import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from panelcast.session import map_concurrently, create_local_df
from panelcast.storage import (
    Buckets,
    KeyedTable,
    Scratch,
    Step,
    Store,
    materialize,
    scratch_scope,
)
from panelcast.storage.scratch import get_shared_directory
from tests.sessions import stopping_at_commit


def ids(store, table):
    return sorted(row.id for row in store.read(table).collect())


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, directory=None)
    context.getCheckpointDir = lambda: context.directory
    context.setCheckpointDir = lambda path: setattr(context, "directory", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_directory_requires_checkpoint_dir_on_a_cluster():
    assert (
        get_shared_directory(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(get_shared_directory(make_fake_session("local[2]", None))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_directory(make_fake_session(master, None))


def test_materialize_writes_to_shared_directory(spark):
    df = materialize(spark.range(5), "test")
    shared_dir = get_shared_directory(spark).removeprefix("file:")
    assert df.count() == 5
    assert all(shared_dir in file for file in df.inputFiles())


def test_discard_preserves_other_scratch_directories(spark):
    scratch = Scratch(spark, "test")
    other_scratch = Scratch(spark, "test")
    other_df = other_scratch.keep(spark.range(3))
    scratch.keep(spark.range(3))
    scratch.discard()
    assert not Path(scratch.path.removeprefix("file:")).exists()
    assert other_df.count() == 3


def test_scratch_scope_deletes_only_its_own_directories_across_threads(spark):
    unscoped = Scratch(spark, "test")
    with pytest.raises(KeyError), scratch_scope():
        scoped = map_concurrently(
            spark, lambda name: Scratch(spark, name), ["one", "other"]
        )
        scoped.append(Scratch(spark, "test"))
        raise KeyError
    paths = [
        Path(scratch.path.removeprefix("file:")) for scratch in (unscoped, *scoped)
    ]
    assert [path.exists() for path in paths] == [True, False, False, False]


def test_multi_table_commit_is_atomic(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    Store(spark, tmp_path).commit(
        replace={"a": spark.range(2)}, append={"b": spark.range(1)}
    )
    changes = {"replace": {"a": spark.range(5, 6)}, "append": {"b": spark.range(7, 8)}}
    with stopping_at_commit(1):
        Store(spark, tmp_path).commit(**changes)
    store = Store(spark, tmp_path)
    snapshot_df = store.read("a")
    assert (ids(store, "a"), ids(store, "b")) == ([0, 1], [0])
    store.commit(**changes)
    assert (ids(store, "a"), ids(store, "b")) == ([5], [0, 7])
    assert snapshot_df.count() == 2
    assert (tmp_path / "notes.txt").exists()


def test_commit_is_idempotent_per_step(spark, tmp_path):
    for step in (
        Step("feed", 0),
        Step("feed", 1),
        Step("feed", 0),
        Step("other"),
        Step("other"),
    ):
        Store(spark, tmp_path).commit(append={"a": spark.range(1)}, step=step)
    assert ids(Store(spark, tmp_path), "a") == [0, 0, 0]


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = Store(spark, tmp_path, retained_commits=0)
    stale_writer = Store(spark, tmp_path)
    for _ in range(2):
        writer.commit(replace={"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit(replace={"a": spark.range(2)})
    assert ids(Store(spark, tmp_path), "a") == [0]


def test_unknown_table_and_schema_mismatch_raise_errors(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(append={"a": spark.range(0)})
    with pytest.raises(LookupError, match="no table 'b'"):
        store.read("b")
    with pytest.raises(ValueError, match="cannot append"):
        store.commit(append={"a": spark.range(1).toDF("other")})


@pytest.mark.parametrize(
    ("n_base_rows", "keeps_its_base", "buckets"),
    [(4, False, None), (400, True, None), (4, False, Buckets(["key"], 3))],
)
def test_keyed_table_upserts_and_deletes_by_key(
    spark, tmp_path, n_base_rows, keeps_its_base, buckets
):
    def flatten_rows(rows_by_key):
        return [row for rows in rows_by_key.values() for row in rows]

    rng = random.Random(2)
    store = Store(spark, tmp_path)
    table = KeyedTable(store, "t", ["key"], max_merges=2, buckets=buckets)
    expected = {key: [(-1, key)] for key in range(n_base_rows)}
    table.merge(create_local_df(spark, flatten_rows(expected), "value int, key int"))
    base_dirs = store.folders("t_base")
    for batch in range(6):
        upserts = {
            key: [(batch, key)] * rng.randint(1, 2)
            for key in rng.sample(range(8), batch % 4)
        }
        deletes = rng.sample(range(8), 2)
        table.merge(
            create_local_df(spark, flatten_rows(upserts), "value int, key int"),
            remove=create_local_df(spark, zip(deletes), "key int"),
        )
        expected = {
            key: rows for key, rows in expected.items() if key not in deletes
        } | upserts
        assert sorted(table.read().collect()) == sorted(flatten_rows(expected))
        assert len(store.folders("t_changes")) <= 2
    assert (store.folders("t_base") == base_dirs) == keeps_its_base


def test_repeated_merges_use_bounded_storage_and_retain_previous_run_files(
    spark, tmp_path
):
    def merge(store, batch):
        df = create_local_df(spark, [(batch % 5, batch)], "key int, value int")
        KeyedTable(store, "t", ["key"], max_merges=8).merge(df)

    merge(Store(spark, tmp_path), 0)
    store = Store(spark, tmp_path, retained_commits=2)
    (previous_base_dir,) = store.folders("t_base")
    for batch in range(1, 35):
        merge(store, batch)
        assert len(list(tmp_path.glob("t_*/0*"))) <= 9 + 2 + 3
        assert len(list(tmp_path.glob("_commits/*.json"))) <= 1 + 3
    rows = KeyedTable(Store(spark, tmp_path), "t", ["key"]).read().collect()
    assert sorted(rows) == [(key, 30 + key) for key in range(5)]
    assert previous_base_dir in store.superseded()
