"""Test the query and stream CLIs end to end, from argument parsing to output files."""

import inspect

import pytest

from starcast.catalog import all_queries
from starcast.cli import query, stream
from starcast.features.matrix import FeatureTables
from starcast.models.model_store import save_model
from starcast.streaming import activity, ratings
from tests import edge_cases
from tests.support import TABLE_SCHEMAS, write_parquet


@pytest.fixture(scope="module")
def folders(spark, edge, edge_dir, small_model, tmp_path_factory):
    """Write edge-case streaming inputs, a model and its features, and return paths by name."""
    base_dir = tmp_path_factory.mktemp("tools")
    for name, rows in edge_cases.TABLES.items():
        write_parquet(base_dir / name / "0.parquet", rows, TABLE_SCHEMAS[name])
    save_model(spark, small_model, str(base_dir / "model"))
    FeatureTables.write(edge, str(base_dir / "features"))
    return {"tables": edge_dir, **{path.name: str(path) for path in base_dir.iterdir()}}


def test_query_cli_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        query.main(["--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())


def test_queries_and_cli_default_to_800_rounds(capsys):
    query_params = [
        inspect.signature(function).parameters for function in all_queries().values()
    ]
    assert {
        params["settings"].default.rounds
        for params in query_params
        if "settings" in params
    } == {800}
    with pytest.raises(SystemExit):
        query.main(["--help"])
    assert "--rounds ROUNDS [800]" in " ".join(capsys.readouterr().out.split())


def test_query_cli_writes_result(spark, edge_dir, tmp_path):
    query.main(["top_categories", edge_dir, "--result", str(tmp_path)])
    assert min(spark.read.parquet(str(tmp_path)).collect()) == (1, "Restaurants", 4)


@pytest.mark.parametrize(
    ("job", "inputs", "table", "row_count"),
    [
        ("posts", ["tips", "photos"], activity.post_count_table, 5),
        ("monthly-tips", ["tips"], activity.monthly_tip_table, 3),
        ("checkins", ["checkins"], activity.checkin_table, 6),
        ("user-stats", ["train_ratings", "tables"], ratings.user_stats_table, 4),
        ("errors", ["holdout_pairs", "model", "features"], ratings.error_table, 5),
    ],
)
def test_stream_cli_populates_table(
    spark, folders, tmp_path, job, inputs, table, row_count
):
    stream.main([job, *map(folders.get, inputs), str(tmp_path)])
    assert table(spark, str(tmp_path)).read().count() == row_count


def test_stream_cli_scores_pairs(spark, folders, tmp_path):
    inputs = ["holdout_pairs", "model", "features"]
    stream.main(["score", *map(folders.get, inputs), str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == len(edge_cases.HOLDOUT)
