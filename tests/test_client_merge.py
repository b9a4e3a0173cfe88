"""The incremental clients table survives stops and repeated batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.model import ShopModel
from marketlens.streaming import clients
from tests.conftest import assert_same_rows, spark_rows


def test_merge_resumes_after_a_stop(spark, sf0001, tmp_path):
    model, root = ShopModel.from_dir(spark, sf0001), str(tmp_path)
    top = model.messages.agg(F.max("row_ord")).first()[0]
    size = top // 7 + 1
    part = lambda df, b: df.where((F.col("row_ord") >= b * size) & (F.col("row_ord") < (b + 1) * size))
    for b in range(4):
        assert clients.apply_batch(spark, root, b, part(model.messages, b), part(model.first_purchases, b), merge_every=3)
    # An attempt at batch 4 that stopped half way, with rows that must never show up.
    half = f"{root}/batch-{4:09d}-stopped"
    clients.batch_state(model.messages.withColumn("user_id", F.lit(-1)), None).write.parquet(half)
    (tmp_path / half.rsplit("/", 1)[1] / "_SUCCESS").unlink()
    assert clients.last_applied(spark, root) == 3
    assert not clients.apply_batch(spark, root, 3, part(model.messages, 3), None)
    clients.merge_in_batches(spark, model.messages, model.first_purchases, root, size)
    found = clients.clients_view(clients.read_state(spark, root))
    assert_same_rows(spark_rows(found), spark_rows(model.client_registry), "clients after a restart")


def test_a_long_history_is_applied_in_few_steps(spark, sf0001, tmp_path):
    model, root = ShopModel.from_dir(spark, sf0001), str(tmp_path)
    top = model.messages.agg(F.max("row_ord")).first()[0]
    assert clients.merge_in_batches(spark, model.messages, model.first_purchases, root, batch_rows=3) == top // 3 + 1
    assert clients.last_applied(spark, root) == top // 3
    assert len(list(tmp_path.glob("batch-*"))) <= clients.CATCH_UP_STEPS
    found = clients.clients_view(clients.read_state(spark, root))
    assert_same_rows(spark_rows(found), spark_rows(model.client_registry), "clients of a long history")
    clients.merge_in_batches(spark, model.messages, model.first_purchases, root, batch_rows=3)
    assert len(list(tmp_path.glob("batch-*"))) <= clients.CATCH_UP_STEPS
