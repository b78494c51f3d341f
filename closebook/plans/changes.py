"""Insert, update, replace and delete rows in stored tables while enforcing their constraints.

When rows share a key, `order_by` lists the columns that define their arrival order. Together these
columns must uniquely identify an incoming row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from closebook.functions.logic import any_null, any_of
from closebook.operators.columns import require_columns
from closebook.operators.constraints import (
    check_foreign_key,
    conform_to_schema,
    is_valid_row,
)
from closebook.operators.joins import join_skewed
from closebook.operators.keys import keep_first, keep_last, flag_existing_keys
from closebook.operators.patches import apply_patches, net_patches
from closebook.operators.series import union_by_name
from closebook.schemas import SECURITY_PRICES, STORED_TABLES, TableSpec
from closebook.storage.scratch import materialize, staged
from closebook.storage.table import Table
from closebook.storage.warehouse import Warehouse


class ConstraintViolation(ValueError):
    """Raised when a strict write would violate a constraint. Nothing is written."""


def validate_rows(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform rows to a table's schema and list violations, including foreign key violations, in `reasons`."""
    require_columns(df, spec.key)
    validated_df = conform_to_schema(df, spec, keep)
    if spec.parent:
        validated_df = check_foreign_key(
            validated_df, warehouse.stored(spec.parent).read(), spec.parent.key
        )
    return validated_df


def validate_and_quarantine(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform rows to the schema, write valid rows to `conformed/<table>` and quarantine invalid rows."""
    conformed = conform_to_schema(df, spec, keep)
    invalid_df = warehouse.set_aside(
        f"flagged_{spec.name}", conformed.filter(~is_valid_row())
    )
    return (
        warehouse.table(f"conformed/{spec.name}")
        .append(conformed.filter(is_valid_row()))
        .unionByName(invalid_df)
    )


def select_new_rows(
    validated_df: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    """Return the first valid row for each key not yet in the table. `validated_df` should be materialized."""
    valid_df = validated_df.filter(is_valid_row()).drop("reasons")
    return keep_first(valid_df, table.key, order_by).join(
        table.near(valid_df), table.key, "left_anti"
    )


def insert_new(
    warehouse: Warehouse,
    spec: TableSpec,
    df: DataFrame,
    order_by: Sequence[str],
    label: str | None = None,
) -> DataFrame:
    """Insert the first valid row per new key and quarantine the rest with reasons. Existing rows are unchanged.

    Returns the inserted rows with their `order_by` columns.
    """
    table = warehouse.stored(spec)
    with staged(validate_rows(warehouse, spec, df, order_by)) as validated_df:
        inserted_df = table.append(
            select_new_rows(validated_df, table, order_by), label
        )
        warehouse.set_aside(
            f"skipped_{spec.name}",
            _find_skipped_rows(validated_df, inserted_df, spec, order_by),
            label,
        )
    return inserted_df


def insert_strict(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Insert all rows, or raise `ConstraintViolation` and insert none."""
    table = warehouse.stored(spec)
    with staged(validate_rows(warehouse, spec, df)) as validated_df:
        _raise_on_violations(validated_df, table.near(validated_df), spec)
        return table.append(validated_df.drop("reasons"))


def insert_batches(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, batch_by: str
) -> DataFrame:
    """Insert one atomic batch per value of the key column `batch_by`, rejecting batches with any violation.

    Returns each batch's validation result, which is also appended to `batch_verdicts/<table>`: the counts of total,
    invalid, existing and duplicate rows, and whether the batch was `accepted`.
    """
    table = warehouse.stored(spec)
    with staged(validate_rows(warehouse, spec, df)) as validated_df:
        results_df = _validate_batches(
            validated_df, table.near(validated_df), spec, [batch_by]
        )
        saved_results_df = warehouse.table(f"batch_verdicts/{spec.name}").append(
            results_df
        )
        accepted_batches = saved_results_df.filter("accepted").select(batch_by)
        table.append(
            join_skewed(validated_df, accepted_batches, [batch_by], "left_semi").drop(
                "reasons"
            )
        )
    return saved_results_df


def upsert_rows(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest valid row per key, overwriting all columns, and quarantine invalid rows.

    Returns the resulting table with `action`: `inserted`, `updated` or `kept`. `df` is read twice.
    """
    key = list(spec.key)
    validated_df = validate_rows(warehouse, spec, df, order_by)
    warehouse.set_aside(f"unfit_{spec.name}", validated_df.filter(~is_valid_row()))
    with staged(
        keep_last(validated_df.filter(is_valid_row()), key, order_by).select(
            *spec.schema.names
        )
    ) as latest_df:

        def merge(existing_df: DataFrame) -> DataFrame:
            action = when(col("is_stored"), "updated").otherwise("inserted")
            upserts_df = flag_existing_keys(latest_df, existing_df, key).withColumn(
                "action", action
            )
            return union_by_name(
                existing_df.join(latest_df, key, "left_anti"),
                upserts_df.drop("is_stored"),
            )

        return (
            warehouse.stored(spec)
            .rewrite(latest_df, merge)
            .fillna("kept", subset="action")
        )


def patch_rows(
    warehouse: Warehouse, spec: TableSpec, patches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Patch the given columns, quarantine patches with a null key column, and return the resulting table."""
    require_columns(patches, spec.key)
    has_null_key = any_null(spec.key)
    updates = net_patches(patches.filter(~has_null_key), spec.key, columns)
    warehouse.set_aside(f"keyless_patches_{spec.name}", patches.filter(has_null_key))
    return warehouse.stored(spec).rewrite(
        updates, lambda existing_df: apply_patches(existing_df, updates, spec.key)
    )


def replace_rows(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Replace all rows of a table, or raise `ConstraintViolation` and leave it unchanged."""
    table = warehouse.stored(spec)
    with staged(validate_rows(warehouse, spec, df)) as validated_df:
        _raise_on_violations(validated_df, table.read().limit(0), spec)
        require_no_orphans(warehouse, spec, validated_df)
        return table.replace(validated_df.drop("reasons"))


def delete_unreferenced(
    warehouse: Warehouse, spec: TableSpec, condition: Column
) -> DataFrame:
    """Delete rows that match a condition, unless another table references them. Deletes do not cascade.

    Returns each matching row's key, its counts from `count_references`, and whether it was `deleted`.
    """
    table = warehouse.stored(spec)
    key = list(spec.key)
    count_cols = [child.name for child in _child_specs(spec)]
    candidates = table.read().filter(condition).select(*key)
    reference_counts = candidates.join(
        count_references(warehouse, spec), key, "left"
    ).fillna(0, subset=count_cols)
    report_df = materialize(
        reference_counts.withColumn(
            "deleted", ~any_of(col(name) > 0 for name in count_cols)
        )
    )
    deletes_df = report_df.filter("deleted")
    table.rewrite(
        deletes_df, lambda existing_df: existing_df.join(deletes_df, key, "left_anti")
    )
    return report_df


def count_references(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return a table's referenced keys, with one row count column named after each child table.

    Price counts come from the coverage summary to avoid scanning the price table.
    """
    children = _child_specs(spec)
    if not children:
        return warehouse.stored(spec).read().select(*spec.key).limit(0)

    def read_references(child: TableSpec) -> DataFrame:
        if child is SECURITY_PRICES:
            return warehouse.coverage().select(
                *spec.key, col("n_bars").alias(child.name)
            )
        return (
            warehouse.stored(child).read().select(*spec.key, lit(1).alias(child.name))
        )

    count_aggs = (zeroifnull(F.sum(child.name)).alias(child.name) for child in children)
    return (
        union_by_name(*map(read_references, children))
        .groupBy(*spec.key)
        .agg(*count_aggs)
    )


def require_no_orphans(
    warehouse: Warehouse, spec: TableSpec, replacement_df: DataFrame
) -> None:
    """Raise `ConstraintViolation` if `replacement_df` omits an existing row that another table references."""
    removed_df = (
        warehouse.stored(spec).read().join(replacement_df, list(spec.key), "left_anti")
    )
    violation = (
        removed_df.join(count_references(warehouse, spec), list(spec.key), "left_semi")
        .select(*spec.key)
        .first()
    )
    if violation:
        raise ConstraintViolation(
            f"other tables still refer to {spec.name} {violation.asDict()}"
        )


def _child_specs(spec: TableSpec) -> list[TableSpec]:
    return [child for child in STORED_TABLES.values() if child.parent is spec]


def _find_skipped_rows(
    df: DataFrame, inserted_df: DataFrame, spec: TableSpec, order_by: Sequence[str]
) -> DataFrame:
    """Return skipped rows with reasons. A valid row's key already exists if not inserted, so no rescan is needed."""
    inserted_keys = inserted_df.select(*spec.key, struct(*order_by).alias("_winner"))
    conflict_reason = when(isnull("_winner"), "already_stored").otherwise(
        "repeated_key"
    )
    return (
        join_skewed(df, inserted_keys, spec.key, "left")
        .filter(~col("_winner").eqNullSafe(struct(*order_by)))
        .withColumn(
            "reasons",
            when(is_valid_row(), array(conflict_reason)).otherwise(col("reasons")),
        )
        .drop("_winner")
    )


def _validate_batches(
    df: DataFrame, existing_df: DataFrame, spec: TableSpec, batch_by: Sequence[str]
) -> DataFrame:
    n_rows = col("n_rows")
    n_valid = col("n_fitting")
    key_counts = df.groupBy(*spec.key).agg(
        count("*").alias("n_rows"), count_if(is_valid_row()).alias("n_fitting")
    )
    return (
        flag_existing_keys(key_counts, existing_df, spec.key)
        .groupBy(*batch_by)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_rows - n_valid).alias("n_unfit"),
            F.sum(when(col("is_stored"), n_valid).otherwise(0)).alias("n_stored"),
            F.sum(greatest(n_valid - 1, lit(0))).alias("n_repeated"),
        )
        .withColumn(
            "accepted", col("n_unfit") + col("n_stored") + col("n_repeated") == 0
        )
    )


def _raise_on_violations(
    df: DataFrame, existing_df: DataFrame, spec: TableSpec
) -> None:
    result = _validate_batches(df, existing_df, spec, []).first()
    if result.n_rows and not result.accepted:
        raise ConstraintViolation(
            f"of {result.n_rows} rows for {spec.name}, {result.n_unfit} do not fit, "
            f"{result.n_stored} are stored already and {result.n_repeated} repeat a key"
        )
