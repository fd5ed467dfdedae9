"""Jobs run again on the same store build upon what the run before left there."""

from formwarden.plans import batch
from formwarden.plans.registry_store import latest_version, read_registry
from tests.conftest import tables


def test_registry_changes_follow_one_another(spark, scratch_dir):
    root = tables("sf0.001")
    batch.register_forms(spark, root, scratch_dir)
    first = read_registry(spark, scratch_dir)
    assert latest_version(spark, scratch_dir) == 1
    again = batch.register_forms(spark, root, scratch_dir)
    assert not again.where("status in ('active', 'pending_review')").count()
    gone = first.first()["form_id"]
    assert batch.remove_forms(spark, root, [gone, "no such form"], scratch_dir).where("removed").count() == 1
    left = read_registry(spark, scratch_dir)
    assert left.select("form_id").distinct().count() == first.select("form_id").distinct().count() - 1
    assert read_registry(spark, scratch_dir, 1).count() == first.count()


def test_ingest_and_dead_letters_are_stored_once(spark, scratch_dir):
    root = tables("sf0.001")
    for job, store in ((batch.ingest_responses, f"{scratch_dir}/ingest"), (batch.failure_feed, f"{scratch_dir}/failures")):
        assert job(spark, root, store).count() == job(spark, root, store).count() > 0


def test_rebuilds_write_the_next_version(spark, scratch_dir):
    for _ in range(2):
        batch.curated_rebuild(spark, tables("sf0.001"), f"{scratch_dir}/curated")
    assert latest_version(spark, f"{scratch_dir}/curated") == 1


def test_no_key_in_query_plans(spark):
    key = "0123456789abcdef"
    plan = batch.deid_encrypt(spark, tables("sf0.001"), key)._jdf.queryExecution().toString()
    assert "aes_encrypt" in plan.lower() and key not in plan
