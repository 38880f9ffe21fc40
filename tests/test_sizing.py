from tallyweave.operators.sizing import (
    estimate_input_bytes,
    estimate_shuffle_tasks,
    scale_shuffle_partitions,
    widened,
)
from tallyweave.session import session_settings
from tallyweave.settings import SHUFFLE_TASK_BYTES
from tallyweave.sources.tables import write_table


def test_shuffle_tasks_scale_with_input_size(spark, tmp_path):
    stored_df = write_table(spark.range(1000), tmp_path / "ids")
    assert widened(stored_df, estimate_shuffle_tasks(stored_df), "id") is stored_df
    with session_settings(
        spark, {SHUFFLE_TASK_BYTES.key: estimate_input_bytes(stored_df) // 7}
    ):
        assert (
            estimate_shuffle_tasks(stored_df),
            estimate_shuffle_tasks(stored_df, growth=2),
        ) == (7, 14)
    assert (
        widened(stored_df, 7, "id")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 7
    )


def test_unknown_input_size_uses_default_shuffle_partitions(spark, tmp_path):
    unknown_size_df = spark.createDataFrame([(1,)], "id bigint")
    joined_df = write_table(spark.range(1000), tmp_path / "ids").join(
        unknown_size_df, "id"
    )
    assert (
        estimate_shuffle_tasks(unknown_size_df)
        == estimate_shuffle_tasks(joined_df)
        == int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def test_shuffle_partitions_increase_only_for_large_input_and_reset_on_exit(
    spark, tmp_path
):
    def get_shuffle_partitions():
        return int(spark.conf.get("spark.sql.shuffle.partitions"))

    stored_df = write_table(spark.range(1000), tmp_path / "ids")
    default_partitions = get_shuffle_partitions()
    with scale_shuffle_partitions(stored_df):
        assert get_shuffle_partitions() == default_partitions
    with session_settings(
        spark, {SHUFFLE_TASK_BYTES.key: estimate_input_bytes(stored_df) // 7}
    ), scale_shuffle_partitions(stored_df, growth=2):
        assert get_shuffle_partitions() == 14
    assert get_shuffle_partitions() == default_partitions
