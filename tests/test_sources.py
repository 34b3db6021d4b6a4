"""Test readers, published outputs and the keyed table."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from aislewise.plans.shoppers import shopper_composite_scores
from aislewise.session import get_checkpoint_dir
from aislewise.sources.delimited import normalize_names, read_delimited
from aislewise.sources.folders import LATEST_VERSION_HINT, Folder
from aislewise.sources.outputs import Outputs
from aislewise.sources.tables import literal_table, read_extracts
from tests import made_up
from tests.comparison import assert_same_rows, collect_rows

JANUARY = date(2021, 1, 5)
MARCH = date(2021, 3, 5)
SCHEMA = "day date, key int, version bigint, amount bigint"


def get_commit_dir(spark, path: Path, commit: int) -> Path:
    """Return the data directory for the given commit of a keyed table."""
    return path / Folder(spark, str(path)).notes(f"v{commit:08d}")["rows"]


def test_extracts_are_unioned_by_name(spark, tmp_path):
    literal_table(
        spark, [(1, float("nan"))], "user_id bigint, lost_estimate double"
    ).write.parquet(f"{tmp_path}/a")
    literal_table(
        spark, [("checkout", 2)], "stage string, user_id bigint"
    ).write.parquet(f"{tmp_path}/b")
    visits = read_extracts(spark, [f"{tmp_path}/a", f"{tmp_path}/b"], "visits")
    expected = [(1, None, None), (2, "checkout", None)]
    assert_same_rows(
        collect_rows(visits.select("user_id", "stage", "lost_estimate")), expected
    )


def test_read_delimited_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_delimited(spark, str(tmp_path), "a int, b int").collect()


def test_normalize_names_rejects_collisions(spark):
    df = literal_table(spark, [], "`Pay Gap 1` int, `PAY_GAP` int")
    assert normalize_names(df).columns == ["pay gap 1", "pay_gap"]
    with pytest.raises(ValueError, match="paygap"):
        normalize_names(df, letters_only=True)


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    rows = [(1, 'a "b", c'), (2, None)]
    for _ in range(2):
        outputs.write_csv(
            "notes", literal_table(spark, rows, "id bigint, note string"), by="id"
        )
    with pytest.raises(Exception, match="stopped"):
        outputs.write_csv(
            "notes",
            spark.range(1).select(
                F.raise_error(F.lit("stopped")).cast("int").alias("id")
            ),
        )
    assert_same_rows(collect_rows(outputs.read_table("notes")), rows)


def test_stage_is_reused_unless_resume_is_disabled(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    assert outputs.stage("stage", lambda: spark.range(3), "same").count() == 3
    assert outputs.stage("stage", lambda: spark.range(5), "same").count() == 3
    assert (
        outputs.stage("stage", lambda: spark.range(0), "same", resume=False).count()
        == 0
    )


def test_partial_rebuild_invalidates_downstream_stages(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))

    def run_pipeline(num_rows: int) -> int:
        clean_df = outputs.stage("clean", lambda: spark.range(num_rows), "same")
        return outputs.stage("daily", lambda: clean_df, outputs.stamp("clean")).count()

    assert run_pipeline(3) == 3
    outputs.stage("clean", lambda: spark.range(5), "same", resume=False)
    assert run_pipeline(9) == 5


def test_stored_stages_are_rebuilt_when_input_changes(spark, tables, tmp_path):
    def count_scores(shoppers: list[dict] | None) -> int:
        input_dir = made_up.write_tables(
            tmp_path / "tables", {"shoppers": shoppers} if shoppers else {}
        )
        return shopper_composite_scores(spark, input_dir, f"{tmp_path}/out").count()

    assert (
        0
        < count_scores(tables["shoppers"][:200])
        < count_scores(tables["shoppers"])
        == count_scores(None)
    )
    assert len(list(tmp_path.glob("out/shopper_segments/*/v*"))) == 2


@pytest.mark.parametrize("hint", ["", "v00000001", "v00000009"])
def test_version_lookup_tolerates_corrupt_or_stale_hint(spark, tmp_path, hint):
    folder = Folder(spark, str(tmp_path))
    for _ in range(3):
        folder.finish(folder.next_version(), {})
    folder._write(folder._location.suffix(f"/{LATEST_VERSION_HINT}"), hint)
    (tmp_path / "v00000004").mkdir()
    assert (folder.latest_version(), folder.next_version()) == (
        "v00000003",
        "v00000005",
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
