import hashlib

from tallyweave.llm.digests import compute_group_digests
from tallyweave.session import session_settings
from tallyweave.settings import SHUFFLE_TASK_BYTES
from tests.support import assert_rows


def test_group_spanning_many_partitions_is_hashed_in_numeric_order(spark):
    df = spark.range(-50, 3000).selectExpr(
        "nullif(id, 7) AS id", "if(id % 1000 = 0, NULL, 'hot') AS kind"
    )
    groups = {
        None: [0, 1000, 2000],
        "hot": [row_id for row_id in range(-50, 3000) if row_id % 1000 and row_id != 7],
    }
    expected = [
        (kind, hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        for kind, ids in groups.items()
    ]
    with session_settings(spark, {SHUFFLE_TASK_BYTES.key: 2000}):
        assert_rows(compute_group_digests(df, ["kind"], "id"), expected)
