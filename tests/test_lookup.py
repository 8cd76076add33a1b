"""Tests for size-aware lookup joins and the shared workspace."""

import pickle
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from marketmood.operators import lookup
from marketmood.operators.news import extract_valid_articles
from marketmood.operators.watchlist import Watchlist
from marketmood.schemas import RAW_NEWS_SCHEMA
from marketmood.sources.files import scratch_folder
from marketmood.workspace import CHECKPOINT_SETTING, get_shared_folder
from tests.helpers import assert_same_rows, assert_scalable_plan


@pytest.mark.usefixtures("either_lookup")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(lookup, "HOT_KEYS", 3)
    fact_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id % 40 END AS key", "id"
    )
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS key", "string(id) AS value")
    joined_df = lookup.join_lookup(fact_df, lookup_df, "key", how)
    assert_scalable_plan(joined_df)
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))


def test_broadcast_size_is_measured_in_bytes_not_rows(table, set_broadcast_budget):
    set_broadcast_budget(10_000)
    assert lookup.fits_in_broadcast(table([("short",)] * 50, "token string"))
    assert not lookup.fits_in_broadcast(table([("long" * 3_000,)], "token string"))
    assert not lookup.fits_in_broadcast(
        table([([0.0] * 2_000,)], "embedding array<float>")
    )
    assert not lookup.fits_in_broadcast(
        table([(["long" * 3_000, None],), (None,)], "`a.b` array<string>")
    )
    assert not lookup.fits_in_broadcast(
        table([({"key": (b"long" * 3_000,)},)], "a map<string, struct<b: binary>>")
    )


def test_token_map_deserializes_without_per_token_objects(spark, table):
    token_map = lookup.TokenMap(
        spark.range(20_000).selectExpr("'word' || id AS token", "int(id + 2) AS value")
    )
    serialized = pickle.dumps(token_map._shared.value)
    tracemalloc.start()
    deserialized = pickle.loads(serialized)
    allocated_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(deserialized) == 20_000 and allocated_bytes < 30 * 20_000
    tokens_df = table(
        [(["word7", "new", "word7"],), ([],), (None,)], "tokens array<string>"
    )
    assert [
        row.ids
        for row in token_map.apply(tokens_df, col("tokens"), "ids", default=1).collect()
    ] == [[9, 1, 9], [], []]


def test_empty_watchlist_keeps_all_valid_articles(table):
    feed = table(
        [(1, "0", "A", *"htus"), (2, "0", None, *"htus"), (3, "never", "A", *"htus")],
        RAW_NEWS_SCHEMA,
    )
    articles = extract_valid_articles(feed, Watchlist(table([], "ticker string")))
    assert_same_rows(articles.select("news_id", "ticker"), [(1, "A"), (2, None)])


def test_scratch_folder_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, set_option, tmp_path
):
    get_shared_folder(spark)
    (tmp_path / "unrelated").touch()
    set_option("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    set_option(CHECKPOINT_SETTING, str(tmp_path))
    with scratch_folder(spark, "scratch") as folder:
        assert Path(folder).parent == tmp_path
        spark.range(3).write.parquet(f"{folder}/rows")
    assert [path.name for path in tmp_path.iterdir()] == ["unrelated"]


def test_local_session_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs
    assert Path(checkpoint_dirs[0]).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session)
