"""Test that compaction and repair jobs make only the changes they report."""

import shutil

import pytest

from orderloom.audits.integrity import (
    foreign_key_orphans,
    table_constraint_report,
    warehouse_integrity_audit,
)
from orderloom.functions.rules import checksum_agg
from orderloom.model import FACTS, ORDER_LINES, PRODUCTS, STAR_TABLES
from orderloom.plans.facts import fact_corrections_merge
from orderloom.session import create_small_dataframe
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import Warehouse
from orderloom.streaming.loads import SKIPPED_LINES
from orderloom.upkeep.housekeeping import (
    compact,
    compact_warehouse,
    get_version_history,
    find_unused_folders,
)
from orderloom.upkeep.references import adopt_orphan_facts, repoint_shadowed_facts
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    create_dataframe,
    local_path,
    read_table,
    write_table,
)
from tests.made_up import JAN, make_fact, make_order_lines, order, make_product
from tests.plain_load import ReferenceWarehouse


@pytest.fixture
def stored(spark, awkward_dir, tmp_path):
    return Tables(spark, awkward_dir).warehouse(
        str(tmp_path / "warehouse"), STAR_TABLES
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, awkward_dir, stored):
    facts = read_table(awkward_dir, FACTS)
    with stored.begin() as run:
        run.replace(FACTS, create_dataframe(spark, FACTS, facts).repartition(5))
        run.commit()

    report = {name: counts for name, *counts in compact(stored).collect()}

    assert report[FACTS.name] == [len(facts), 5, 1]
    ReferenceWarehouse(awkward_dir).assert_equals(stored)
    assert list(get_version_history(stored).values())[1:] == [
        [FACTS.name],
        [t.name for t in STAR_TABLES],
    ]


def test_compaction_includes_tables_outside_star_schema(spark, warehouse):
    for _ in range(3):
        with warehouse.begin() as run:
            run.append(
                SKIPPED_LINES,
                create_dataframe(spark, SKIPPED_LINES, [{"file_name": "a.csv"}]),
            )
            run.commit()

    (report,) = compact_warehouse(spark, warehouse.root, warehouse.root).collect()

    assert report == (SKIPPED_LINES.name, 3, 3, 1)
    assert as_tuples(warehouse.read(SKIPPED_LINES)) == [(None, "a.csv")] * 3


def test_deleting_unused_folders_preserves_latest_version(spark, awkward_dir, stored):
    compact(stored)
    compact(stored)
    uncommitted_run = stored.begin()
    uncommitted_run.append(FACTS, create_dataframe(spark, FACTS, []))

    assert find_unused_folders(stored, keep_versions=2) == []
    unused_folders = find_unused_folders(stored, keep_versions=1)
    assert len(unused_folders) == len(STAR_TABLES)
    for folder in unused_folders:
        shutil.rmtree(local_path(folder))
    uncommitted_run.commit()
    ReferenceWarehouse(awkward_dir).assert_equals(stored)


def test_placeholders_resolve_orphan_facts_without_violating_constraints(spark, stored):
    findings = as_tuples(warehouse_integrity_audit(spark, stored.root))
    assert not adopt_orphan_facts(spark, stored.root, stored.root).isEmpty()
    assert as_tuples(warehouse_integrity_audit(spark, stored.root)) == findings
    assert as_tuples(foreign_key_orphans(spark, stored.root), "passed") == [(True,)] * 3
    assert table_constraint_report(spark, stored.root).where("NOT passed").isEmpty()


def test_repointing_updates_exactly_the_reported_foreign_keys(
    spark, awkward_dir, stored
):
    facts = {fact["order_number"]: fact for fact in read_table(awkward_dir, FACTS)}
    updates = repoint_shadowed_facts(spark, stored.root, stored.root).collect()
    for update in updates:
        facts[update.order_number][update.column_name] = update.new_id

    assert updates
    assert_same_rows(
        stored.read(FACTS).collect(), [fact.values() for fact in facts.values()]
    )


def test_repairs_rewrite_only_affected_files(spark, tmp_path):
    input_dir = tmp_path / "in 100%"
    target_dir = str(tmp_path / "ware house")
    facts = [make_fact(f"A-{n}", product_id=2 if n == 0 else 1) for n in range(6)]
    writer = (
        create_dataframe(spark, FACTS, facts)
        .coalesce(1)
        .write.option("maxRecordsPerFile", 2)
    )
    writer.parquet(str(input_dir / f"{FACTS.name}.parquet"))
    write_table(
        input_dir, PRODUCTS, [make_product(1, "Cello"), make_product(2, "CELLO")]
    )
    corrected_orders = [order(f"A-{n}", currency="EUR") for n in (1, 2)]
    write_table(input_dir, ORDER_LINES, make_order_lines({JAN: corrected_orders}))
    warehouse = Warehouse(spark, target_dir)

    def get_rewritten_order_numbers():
        rows_with_file = warehouse.snapshot().read(FACTS, located=True).collect()
        return sorted(
            row.order_number
            for row in rows_with_file
            if "ware%20house" in row.file.path
        )

    assert repoint_shadowed_facts(spark, str(input_dir), target_dir).count() == 1
    assert get_rewritten_order_numbers() == ["A-0", "A-1"]
    fact_corrections_merge(spark, str(input_dir), target_dir)
    assert get_rewritten_order_numbers() == ["A-0", "A-1", "A-2", "A-3"]
    expected = [(f"A-{n}", 1, "EUR" if n in (1, 2) else "GBP") for n in range(6)]
    assert (
        as_tuples(warehouse.read(FACTS), "order_number", "product_id", "currency")
        == expected
    )

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert repoint_shadowed_facts(spark, str(input_dir), target_dir).isEmpty()
    assert fact_corrections_merge(spark, str(input_dir), target_dir).count() == 6
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_checksum_distinguishes_swapped_values_and_duplicate_pairs(spark):
    rows = [(1, "x", None), (2, None, "x"), *[(3, "x", "x")] * 2, *[(4, "y", "y")] * 2]
    df = create_small_dataframe(spark, rows, "n int, a string, b string")
    checksums_df = df.groupBy("n").agg(checksum_agg(["a", "b"]))
    assert len(set(as_tuples(checksums_df, "digest"))) == 4
