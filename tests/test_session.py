"""Work folders and per-run databases live under the session's shared checkpoint folder."""

from faresight.session import run_database, run_dir, shared_dir


def test_work_goes_under_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(base) and second.startswith(base) and first != second
    database = run_database(spark, "job")
    location = spark.sql(f"DESCRIBE DATABASE `{database}`").where("info_name = 'Location'").first()["info_value"]
    assert base.split(":", 1)[-1].rstrip("/") in location
