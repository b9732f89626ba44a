"""Tests for versioned outputs, the scratch folder and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from songshelf import cli
from songshelf.site import Site
from songshelf.sources.outputs import publishing
from songshelf.sources.scratch import materialize, create_scratch_folder
from songshelf.sources.stored import resolve_path
from tests.helpers import read_csv


def make_stub_session(master: str, conf: dict):
    """Return a SparkSession stub with only the attributes needed to choose a scratch folder."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_failed_run_is_not_published_and_rerun_retains_all_versions(spark, tmp_path):
    def run_job(row_count: int, should_fail: bool = False) -> None:
        with publishing(spark, str(tmp_path)) as out:
            out.table("numbers.parquet", spark.range(row_count))
            if should_fail:
                raise InterruptedError

    def count_published_rows() -> int:
        return spark.read.parquet(
            resolve_path(spark, f"{tmp_path}/numbers.parquet")
        ).count()

    run_job(1)
    with pytest.raises(InterruptedError):
        run_job(2, should_fail=True)
    assert count_published_rows() == 1
    run_job(3)
    assert count_published_rows() == 3
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v00000001",
        "v00000002",
        "v00000003",
    ]


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    for file in materialize(spark.range(3)).inputFiles():
        assert Path(file.removeprefix("file://")).is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_stub_session(master, {}))


def test_cli_options_are_parsed_as_declared_types():
    argv = "release-public-domain --items i --images m --files f --output o --years 1929 1930 --site".split()
    options = cli.build_parser().parse_args([*argv, '{"api_root": "api"}'])
    assert (options.years, options.site) == (["1929", "1930"], Site(api_root="api"))


def test_named_query_can_be_written_as_csv(spark, data_root, tmp_path):
    argv = [
        "query",
        "--data",
        str(data_root / "sf0.001"),
        "--output",
        str(tmp_path),
        "--name",
    ]
    cli.main([*argv, "approx_file_size_quantiles"])
    assert "image/jpeg" in [
        row["filemime"] for row in read_csv(tmp_path, "approx_file_size_quantiles.csv")
    ]
    with pytest.raises(ValueError, match="Choose from: add_subjects"):
        cli.main([*argv, "no_such_query"])
