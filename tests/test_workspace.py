import pytest
from pyspark.errors import PySparkException

from tallyweave.sources.files import Location
from tallyweave.sources.tables import write_table
from tallyweave.workspace import IterationCheckpoints, materialize, temporary_steps


def input_files_exist(df):
    return all(Location(df.sparkSession, file).exists() for file in df.inputFiles())


@pytest.mark.parametrize("keep", [1, 2])
def test_checkpoints_retain_latest_states_and_original_input(spark, tmp_path, keep):
    checkpoints = IterationCheckpoints(keep)
    states = [write_table(spark.range(3), tmp_path / "given")]
    for _ in range(3):
        state_df, n_rows = checkpoints.store_and_count(
            states[-1].selectExpr("id + 10 AS id")
        )
        states.append(state_df)
    assert (sorted(row.id for row in state_df.collect()), n_rows) == ([30, 31, 32], 3)
    assert [input_files_exist(state_df) for state_df in states] == [
        True,
        False,
        keep == 2,
        True,
    ]


def test_failed_iteration_preserves_last_checkpoint(spark):
    checkpoints = IterationCheckpoints()
    state_df = checkpoints.store(spark.range(3))
    with pytest.raises(PySparkException):
        checkpoints.store(state_df.selectExpr("bigint(raise_error('stopped')) AS id"))
    assert state_df.count() == 3


def test_checkpoints_reject_zero_retention():
    with pytest.raises(ValueError):
        IterationCheckpoints(keep=0)


def test_temporary_steps_cleans_up_only_its_own_scope(spark):
    before_df = materialize(spark.range(3))
    checkpoints = IterationCheckpoints()
    with temporary_steps(spark):
        outer_df = materialize(before_df)
        with temporary_steps(spark):
            inner_df = IterationCheckpoints().store(outer_df)
        assert input_files_exist(outer_df) and not input_files_exist(inner_df)
        result_df = checkpoints.store(outer_df)
    after_df = materialize(result_df)
    assert [
        input_files_exist(df) for df in (before_df, outer_df, result_df, after_df)
    ] == [True, False, True, True]


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Location(spark, tmp_path)
    for name in "ab":
        (folder / name).write_text(name)
    with pytest.raises(OSError, match="rename"):
        (folder / "a").rename("b")
    (folder / "a").rename("c")
    assert [(folder / name).read_text() for name in folder.names()] == ["b", "a"]
