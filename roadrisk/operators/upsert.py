"""Field-level upsert of collision records into the store.

Each stored collision tracks the source page of every value. The merge is therefore idempotent and
independent of the order in which pages are applied, which makes reruns, late-arriving pages and
replayed micro-batches safe.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.numbers import total
from roadrisk.operators.collision_records import BROKEN_PAGE, RECORD_REASONS
from roadrisk.schemas import COLLISION_FIELDS, to_struct_ddl

MERGE_KEY = "collision_id"
VALUE_FIELDS = tuple(name for name in COLLISION_FIELDS if name != MERGE_KEY)

STORED_FIELDS = {
    **COLLISION_FIELDS,
    "extras": "map<string, struct<page_id: bigint, value: string>>",
    "supplied_by": to_struct_ddl(dict.fromkeys(VALUE_FIELDS, "bigint")),
}


def _last_non_null(column: str) -> str:
    """Build a SQL aggregate that returns the last non-null value with its page and position."""
    return (
        f"max(if({column} IS NULL, NULL, struct(page_id, position, {column} AS value)))"
    )


def _field_expressions(build_expr: Callable[[str], str]) -> list[str]:
    return [f"{build_expr(name)} AS {name}" for name in VALUE_FIELDS]


def _deduplicate_updates(records: DataFrame) -> DataFrame:
    """Reduce updates to one row per id. Partial aggregation combines duplicates before the shuffle."""
    fields = records.groupBy(MERGE_KEY).agg(
        F.expr(f"struct({', '.join(_field_expressions(_last_non_null))}) AS new")
    )
    extras = (
        records.select(MERGE_KEY, "page_id", "position", F.explode("extras"))
        .groupBy(MERGE_KEY, "key")
        .agg(F.expr(f"{_last_non_null('value')} AS last"))
        .groupBy(MERGE_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(key, struct(last.page_id, last.value)))) AS new_extras"
            )
        )
    )
    return fields.join(extras, MERGE_KEY, "left")


def _supersedes(update: str, stored_page_id: str) -> str:
    return f"{update}.page_id >= coalesce({stored_page_id}, {update}.page_id)"


def _merged_value(name: str) -> str:
    is_newer = _supersedes(f"new.{name}", f"supplied_by.{name}")
    return f"if({is_newer}, new.{name}.value, {name})"


def upsert_collisions(target: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert accepted records into ``target``, which has the :data:`STORED_FIELDS` schema, returning one row per id.

    Each field takes its last non-null value, ordered by page and then position, so a missing field never
    overwrites a value. A left join unioned with the new ids replaces a full outer join, which Spark could
    not run as a broadcast join even when there are few updates.
    """
    updates = _deduplicate_updates(records)
    joined = target.join(updates, MERGE_KEY, "left").unionByName(
        updates.join(target.select(MERGE_KEY), MERGE_KEY, "left_anti"),
        allowMissingColumns=True,
    )
    source_page_exprs = _field_expressions(
        lambda name: f"greatest(new.{name}.page_id, supplied_by.{name})"
    )
    merge_extras_expr = (
        f"(key, old, fresh) -> if({_supersedes('fresh', 'old.page_id')}, fresh, old)"
    )
    return joined.selectExpr(
        MERGE_KEY,
        *_field_expressions(_merged_value),
        f"coalesce(map_zip_with(extras, new_extras, {merge_extras_expr}), extras, new_extras) AS extras",
        f"struct({', '.join(source_page_exprs)}) AS supplied_by",
    )


def upsert_audit(target: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row of audit counts for upserting normalized ``records``, including rejected ones, into ``target``.

    The first record of a new id counts as an insert, and every other accepted record as an update.
    """
    in_store = F.col("in_store").isNotNull()
    count_exprs = {
        "pages": F.count_if(~in_store & (F.coalesce("position", F.lit(1)) == 1)),
        "broken_pages": F.count_if(F.col("reason") == BROKEN_PAGE),
        "received": F.count("position"),
        "rejected": F.count_if(F.col("reason").isin(*RECORD_REASONS)),
        "stored": F.count_if(in_store),
    }
    insert_count = F.count_if((F.col(MERGE_KEY) != 0) & (F.col("stored") == 0))
    return (
        records.select(MERGE_KEY, "position", "reason")
        .unionByName(
            target.select(MERGE_KEY, F.lit(True).alias("in_store")),
            allowMissingColumns=True,
        )
        .groupBy(MERGE_KEY)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .agg(
            *(
                total(name).alias(name)
                for name in ("pages", "broken_pages", "received", "rejected")
            ),
            insert_count.alias("inserted"),
            (total("received") - total("rejected") - insert_count).alias("updated"),
            (total("stored") + insert_count).alias("stored_after"),
        )
    )
