"""Tables that are replaced whole, and the cell tables kept in them."""
from frameops.sources import versions
from frameops.sources.tables import read_table


def test_a_stop_before_the_switch_keeps_the_version_before(spark, tmp_path):
    path = str(tmp_path / "table")
    assert versions.current_version(spark, path) == (0, None)
    versions.publish(spark.range(3), path)
    number, folder = versions.current_version(spark, path)
    spark.range(9).write.parquet(f"{path}/version-{number + 1}-stopped")  # files of a job that was stopped before the switch
    assert versions.current_version(spark, path) == (number, folder) and spark.read.parquet(folder).count() == 3
    versions.publish(spark.read.parquet(folder).selectExpr("id + 1 as id"), path)
    number, folder = versions.current_version(spark, path)
    assert number == 2 and {r.id for r in spark.read.parquet(folder).collect()} == {1, 2, 3}
