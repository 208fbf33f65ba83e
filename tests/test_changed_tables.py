import os
import shutil

from wayfarer.plans import models
from wayfarer.session import scratch_path
from wayfarer.sources.tables import SCHEMAS, read_table


def test_new_tables_give_new_answers_in_one_session(spark, odd_dir):
    base = scratch_path(spark, "changing").removeprefix("file:")
    os.makedirs(base)
    for name in SCHEMAS:
        shutil.copyfile(f"{odd_dir}/{name}.parquet", f"{base}/{name}.parquet")
    before = models.user_item_matrix(spark, base).count()
    fewer = read_table(spark, odd_dir, "visit_history").where("UserID % 2 = 0")
    fewer.write.mode("overwrite").parquet(f"{base}/more.parquet")
    target = f"{base}/visit_history.parquet"
    part = spark.read.parquet(f"{base}/more.parquet").toPandas()
    part.to_parquet(target)
    assert 0 < models.user_item_matrix(spark, base).count() < before
