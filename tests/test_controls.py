"""The monthly control suite: which controls it runs, and what it stores."""

import tempfile

from pyspark.sql import functions as F

from hypotheca.plans import controls, quality, source, tapes
from hypotheca.sources.tables import Tables


def test_suite_stores_the_breaches_of_every_control(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="controls-test-")
    got = controls.monthly_control_suite_job(spark, sf_dir, "2026-03-31", path)
    counts = {r["control"]: r["count"] for r in got.groupBy("control").count().collect()}
    assert spark.read.parquet(path).count() == sum(counts.values())
    t = Tables(spark, sf_dir)
    losses = quality.realised_losses(tapes.book_b_records(t.esma_loans_raw)).where("cut_off = DATE'2026-03-31'")
    copies = quality.duplicate_keys(t.ecb_tape_raw).where(F.col("pool_cut_off_date").rlike("^31.0?3.2026$"))
    terms = source.bridge_loans_job(spark, sf_dir).where("NOT coalesce(term_check, false)")
    codes = quality.code_domain(t.esma_loans_raw.where(F.col("etl_source_file").contains("_2026_03_"))).where("NOT in_domain")
    for name, want in {"realised_losses": losses, "duplicate_keys": copies, "bridge_loans": terms, "code_domain": codes}.items():
        print(name, counts.get(name, 0))
        assert counts.get(name, 0) == want.count()
    assert counts["duplicate_keys"] > 0
