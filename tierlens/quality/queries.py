"""Quality reports, violations and audits over the warehouse in ``data_dir``."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.plans.warehouse import SHARED_STAGING, Warehouse
from tierlens.quality import audits, catalog, checks, report, rules
from tierlens.sources import tables
from tierlens.sources.store import TableStore


def quality_report_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the nine staging models."""
    return _build_report(spark, data_dir, rules.STAGING_EXPECTATIONS).drop("model_rows")


def quality_report_intermediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the four intermediate models and report each model's row count."""
    return _build_report(
        spark, data_dir, rules.INTERMEDIATE_EXPECTATIONS, "stage_usage"
    )


def quality_report_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the seven marts."""
    return _build_report(spark, data_dir, rules.MART_EXPECTATIONS).drop("model_rows")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on all twenty models and report each model's row count."""
    return _build_report(spark, data_dir, rules.ALL_EXPECTATIONS, *SHARED_STAGING)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moveset fact rows with a null tier key, month key or weight."""
    moves_df = Warehouse.at(spark, data_dir).dated_moves
    violations_df = checks.check_not_null(
        moves_df, ["tier_key", "month_key", "move_usage_pct"]
    )
    return violations_df.select(
        "pokemon_name", "move_name", *tables.SNAPSHOT_KEY, "null_columns"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog ids and type names that were loaded more than once."""
    model = Warehouse.at(spark, data_dir).model
    unique_keys = [
        ("stage_pokemon", "pokemon_id"),
        ("stage_moves", "move_id"),
        ("stage_types", "type_id"),
        ("stage_types", "type_name"),
        ("stage_abilities", "ability_id"),
        ("stage_evolutions", "chain_id"),
    ]
    return _union_violations(
        {
            (name, column): checks.check_unique(model(name), column)
            for name, column in unique_keys
        }
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid damage classes in the full move load history and in the current moves."""
    model = Warehouse.at(spark, data_dir).model
    violations = {
        (name, "damage_class"): checks.check_accepted_values(
            model(name), "damage_class", rules.DAMAGE_CLASSES
        )
        for name in ("stage_moves", "dim_moves")
    }
    return _union_violations(violations).drop("column_name")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned keys: teammates and snapshot tiers without usage, and learnable moves not in the catalog."""
    model = Warehouse.at(spark, data_dir).model
    foreign_keys = {
        ("stage_teammates", "teammate_name"): ("stage_usage", "pokemon_name"),
        ("stage_movesets", "tier"): ("dim_tiers", "tier_id"),
        ("movepool", "move_name"): ("dim_moves", "move_name"),
    }
    return _union_violations(
        {
            (child, column): checks.check_relationships(
                model(child), column, model(parent), parent_column
            )
            for (child, column), (parent, parent_column) in foreign_keys.items()
        }
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each load is complete, partial or duplicated across the three snapshot tables."""
    read = TableStore(spark, data_dir).read
    return audits.load_reconciliation(
        read(tables.RAW_MOVESETS), read(tables.RAW_USAGE), read(tables.RAW_TEAMMATES)
    )


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities added, dropped or changed by each snapshot reload."""
    return audits.reload_changes(TableStore(spark, data_dir).read(tables.RAW_USAGE))


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact tables' entity and move names that have no catalog match."""
    warehouse = Warehouse.at(spark, data_dir)
    return audits.unmatched_names(warehouse.fct_usage, warehouse.fct_moveset)


def name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog entity for each usage name that has no case-insensitive match."""
    warehouse = Warehouse.at(spark, data_dir)
    return audits.name_resolution(warehouse.usage, warehouse.dim_pokemon)


def move_legality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves that entities are reported to use but cannot learn."""
    warehouse = Warehouse.at(spark, data_dir)
    return audits.move_legality(
        warehouse.move_usage,
        warehouse.dim_pokemon,
        warehouse.dim_moves,
        warehouse.movepool,
    )


def type_chart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the attacker's and defender's damage multipliers for each pair of types."""
    return catalog.type_chart_audit(Warehouse.at(spark, data_dir).current_types)


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types of each catalog load, flagging those not seen in an earlier load."""
    store = TableStore(spark, data_dir)
    return catalog.detect_schema_drift(
        {table.name: store.read(table) for table in tables.CATALOG_TABLES}
    )


def _build_report(
    spark: SparkSession,
    data_dir: str,
    expectations: Iterable[rules.Expectations],
    *shared_models: str
) -> DataFrame:
    warehouse = Warehouse.at(spark, data_dir).store_staged(*shared_models)
    return report.quality_report(
        spark, warehouse.whole_model, expectations
    ).as_dataframe(spark)


def _union_violations(violations: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Union the violations of several model columns, casting their values to strings."""
    labelled_dfs = (
        df.withColumn("value", F.col("value").cast("string")).select(
            F.lit(model_name).alias("model"), F.lit(column).alias("column_name"), "*"
        )
        for (model_name, column), df in violations.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
