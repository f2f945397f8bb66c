"""Row-level diffs between two versions of a store, for inspecting a write or syncing a replica."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct

from ordermill.functions.logic import first_matching_label
from ordermill.operators.constraints import require_no_violations
from ordermill.operators.keyed import union_by_name
from ordermill.schema import CUSTOMERS, TABLES, Table
from ordermill.shop import Change
from ordermill.sources.csv_dump import compute_control_totals
from ordermill.sources.store import Rewrite, Store, Version


def diff_table(old: Version, new: Version, table: Table) -> DataFrame:
    """Return each changed key with its `change` ('insert', 'update' or 'delete') and the row `before` and `after`.

    Data files are immutable, so only the rows added or removed between the two versions are compared.
    """

    def read_unshared_rows(version: Version, other: Version, alias: str) -> DataFrame:
        return version.read_unshared(table, other).select(
            table.key, struct(*table.columns).alias(alias)
        )

    before, after = col("before"), col("after")
    change_type = first_matching_label(
        {"insert": before.isNull(), "delete": after.isNull()}, otherwise="update"
    )
    return (
        read_unshared_rows(old, new, "before")
        .join(read_unshared_rows(new, old, "after"), table.key, "full")
        .filter(~before.eqNullSafe(after))
        .select(table.key, change_type.alias("change"), before, after)
    )


def write_version_diff(old: Version, new: Version, output: Store) -> Version:
    """Publish the diffs of all five tables as `<table>_changes`, after verifying that they turn `old` into `new`."""
    latest = output.latest()
    staged_tables = latest.write(
        {
            _changes_table_name(table): Rewrite(diff_table(old, new, table))
            for table in TABLES
        }
    )
    replayed = old.shop.after(diff_to_changes(replace(latest, tables=staged_tables)))
    require_no_violations(
        compute_control_totals(new.shop).exceptAll(compute_control_totals(replayed)),
        "The changes miss the new version",
    )
    return latest.publish(staged_tables)


def diff_to_changes(diff: Version) -> dict[str, Change]:
    """Convert the result of `write_version_diff` into changes to commit to a replica of the old version."""

    def build_change(table: Table) -> Change:
        rows = diff.read(_changes_table_name(table))
        added, removed = (
            rows.filter(col(side).isNotNull()) for side in ("after", "before")
        )
        return Change(added=added.select("after.*"), removed=removed.select(table.key))

    return {table.name: build_change(table) for table in TABLES}


def build_change_log(diff: Version) -> DataFrame:
    """Return one entry per changed row, keyed by email or id. Updates list their changed columns and values."""

    def build_table_log(table: Table) -> DataFrame:
        before, after = col("before"), col("after")
        cell_type = "struct<name: string, old: string, new: string>"
        cells = [
            struct(lit(name), before[name], after[name]).cast(cell_type)
            for name in sorted(table.columns)
        ]
        changed_cells = F.filter(
            array(cells),
            lambda cell: (col("change") == "update") & ~cell.old.eqNullSafe(cell.new),
        )
        return diff.read(_changes_table_name(table)).select(
            lit(table.name).alias("table_name"),
            coalesce(after, before)["email" if table is CUSTOMERS else table.key].alias(
                "row_key"
            ),
            "change",
            changed_cells["name"].alias("changed_columns"),
            changed_cells["old"].alias("old_values"),
            changed_cells["new"].alias("new_values"),
        )

    return union_by_name(map(build_table_log, TABLES))


def _changes_table_name(table: Table) -> str:
    return f"{table.name}_changes"
