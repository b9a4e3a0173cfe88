"""Tables that are written once leave no shuffle files behind."""

from __future__ import annotations

from marketlens.session import written_once


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    rows = written_once(spark.range(1000).repartition(4, "id"), "shuffled")
    assert shuffle_files() <= before
    assert rows.count() == 1000
