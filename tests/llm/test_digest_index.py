from tallyhouse.llm.digest_index import (
    DigestIndex,
    compute_digests,
    drop_exact_duplicates,
)
from tests.llm.support import collect_by_id, documents
from tests.support import get_executed_plan


def test_digests_normalize_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a \t\r\n\v\fb",
        "a\nb",
        " a b",
        "A b",
        "a\N{NO-BREAK SPACE}b",
        None,
        "",
        " ",
    ]
    digests = compute_digests(documents(spark, dict(enumerate(texts))))
    index = DigestIndex(spark)
    index.add(digests)
    resolved = collect_by_id(index.resolve(digests), "keep_id", "group_size")
    assert [resolved[doc_id] for doc_id in range(9)] == [
        *[(0, 3)] * 3,
        *[(3, 1), (4, 1), (5, 1)],
        *[(6, 2)] * 2,
        (8, 1),
    ]


def test_reopened_index_retains_earlier_batches_and_is_append_only(spark, tmp_path):
    def ingest_batch(texts: dict) -> set:
        index = DigestIndex(spark, str(tmp_path), buckets=4)
        retained_ids = set(
            collect_by_id(drop_exact_duplicates(documents(spark, texts), index))
        )
        # Simulate a new Spark application, which starts with an empty catalog.
        for table in spark.catalog.listTables(pattern="digest_index_*"):
            spark.sql(f"DROP TABLE {table.name}")
        return retained_ids

    assert ingest_batch({5: "one", 6: "two", 7: "one"}) == {5, 6}
    first_batch_files = set(tmp_path.glob("digests/part-*"))
    second_batch = {1: "two", 2: "three", 3: "three"}
    assert ingest_batch(second_batch) == ingest_batch(second_batch) == {2}
    assert first_batch_files < set(tmp_path.glob("digests/part-*"))
    reopened = DigestIndex(spark, str(tmp_path), buckets=99)
    compacted = reopened.compacted(str(tmp_path / "compacted"), buckets=1).entries()
    assert reopened.buckets == 4 and len(compacted.inputFiles()) == 1
    assert (
        compacted.collect() == sorted(reopened.entries().collect())
        and compacted.count() == 3
    )


def test_anti_join_does_not_shuffle_bucketed_index(spark):
    digests = compute_digests(documents(spark, {1: "one", 2: "two"}))
    index = DigestIndex(spark)
    index.add(digests)
    plan = get_executed_plan(index.unseen(digests))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    index_side = plan[plan.rindex("+- Sort") :]
    assert "Bucketed: true" in index_side and "Exchange" not in index_side
