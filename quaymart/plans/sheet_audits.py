"""Pre-load data quality checks on the raw sources. They use cleaned values and do not reject invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.cells import CellParser
from quaymart.functions.derived import (
    IDENTIFIER_INPUTS,
    MEASURE_INPUTS,
    derived_identifiers,
    derived_measures,
)
from quaymart.loading.facts import KEY_LOOKUP_COLUMNS, with_surrogate_keys
from quaymart.model.record import FIELDS, FIELD_BY_NAME, Field, get_fields
from quaymart.model.star import CALL, DATE, DIMENSIONS, FACT_FOREIGN_KEYS, Dimension
from quaymart.operators.cleaning import (
    validate,
    clean,
    explode_faults,
    group_fields_by_rule,
)
from quaymart.operators.joins import look_up
from quaymart.operators.rows import create_literal_df, union_all
from quaymart.operators.sizes import repartition_if_needed
from quaymart.sources.messages import (
    OFFSET,
    FolderTopic,
    validate_messages,
    parse_message_values,
)
from quaymart.sources.sheet import ROW_NO, read_raw_sheet, read_sheet_values
from quaymart.sources.star import Star


def sheet_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each raw column with counts of missing, invalid and valid cells and an exact distinct count."""
    raw_sheet = read_raw_sheet(spark, location)
    cells = union_all(
        _validate_cells(raw_sheet, parser, fields)
        for parser, fields in group_fields_by_rule(raw_sheet).items()
    )
    column_stats = (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy("at")
        .agg(
            F.expr("sum(count) FILTER (WHERE missing) AS missing_cells"),
            F.expr(
                "sum(count) FILTER (WHERE NOT missing AND NOT usable) AS unusable_cells"
            ),
            F.expr("sum(count) FILTER (WHERE usable) AS usable_cells"),
            F.expr("count_if(usable) AS distinct_values"),
        )
    )
    column_lookup = create_literal_df(
        spark,
        list(enumerate(field.column for field in FIELDS)),
        "at int, column_name string",
    )
    return column_lookup.join(column_stats, "at", "left").drop("at").fillna(0)


def _validate_cells(
    raw_sheet: DataFrame, parser: CellParser, fields: Sequence[Field]
) -> DataFrame:
    """Unpivot ``fields`` to one row per cell, with validation flags and the cleaned value in ``<kind>_value``."""
    stack_args = ", ".join(f"{FIELDS.index(field)}, {field.column}" for field in fields)
    cells = raw_sheet.selectExpr(f"stack({len(fields)}, {stack_args}) AS (at, cell)")
    return cells.selectExpr(
        "at", "cell", f"{parser.value('cell')} AS value"
    ).selectExpr(
        "at",
        f"value IS NULL AND {parser.is_missing('cell')} AS missing",
        "value IS NOT NULL AS usable",
        f"value AS {parser.domain.kind.name.lower()}_value",
    )


def fault_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the validation errors that block loading, for reporting to data producers.

    Returns a record count and the first example per source, field and fault. The example is a
    sheet row number or a feed offset. Duplicate offsets are counted once.
    """
    validated_sheet = validate(
        repartition_if_needed(read_raw_sheet(spark, location), ROW_NO)
    )
    validated_feed = validate_messages(
        repartition_if_needed(FolderTopic.at(spark, location).read(spark))
    )
    faults = union_all(
        df.selectExpr(
            f"'{source}' AS source",
            f"{position_col} AS place",
            f"{explode_faults()} AS (field, fault)",
        )
        for source, df, position_col in (
            ("sheet", validated_sheet, ROW_NO),
            ("feed", validated_feed, OFFSET),
        )
    )
    return (
        faults.filter("fault IS NOT NULL")
        .groupBy("source", "field", "fault")
        .agg(
            F.count_distinct("place").alias("records"),
            F.min("place").alias("first_example"),
        )
    )


def dimension_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find natural keys with conflicting attributes in the sheet. A load would keep only the first variant."""
    raw_sheet = read_raw_sheet(spark, location)
    variants = union_all(
        _count_variants(raw_sheet, dimension)
        for dimension in DIMENSIONS
        if dimension is not DATE
    )
    return (
        variants.groupBy("dimension", "natural_key")
        .agg(
            F.count("*").alias("variants"),
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.min_by("rows", "first_row")).alias("differing_rows"),
        )
        .filter("variants > 1 AND natural_key IS NOT NULL")
    )


def _count_variants(raw_sheet: DataFrame, dimension: Dimension) -> DataFrame:
    columns = (dimension.natural_key, *dimension.attributes)
    return (
        clean(raw_sheet, get_fields(*columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("rows"), F.min(ROW_NO).alias("first_row"))
        .selectExpr(
            f"'{dimension.name}' AS dimension",
            f"string({columns[0]}) AS natural_key",
            "rows",
            "first_row",
        )
    )


def resolve_fact_keys(spark: SparkSession, location: str) -> DataFrame:
    """Look up each sheet row's nine surrogate keys and flag whether its call exists. No dimension rows are inserted."""
    star = Star(spark, location)
    sheet_rows = read_sheet_values(spark, location, CALL.key, *KEY_LOOKUP_COLUMNS)
    existing_calls = star.read(CALL).selectExpr(CALL.key, "true AS call_known")
    resolved_keys = with_surrogate_keys(sheet_rows, star, ROW_NO, CALL.key).select(
        ROW_NO, *FACT_FOREIGN_KEYS
    )
    return (
        look_up(resolved_keys, {CALL.key: existing_calls}, source=sheet_rows)
        .drop(CALL.key)
        .fillna({"call_known": False})
    )


def derived_measure_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find reported durations, totals and productivities that are missing or differ from their recomputed values."""
    return _find_mismatches(
        spark, location, derived_measures(), MEASURE_INPUTS, "double"
    )


def derived_identifier_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find reported call IDs and radio codes that are missing or differ from those derived by the naming rules."""
    return _find_mismatches(
        spark, location, derived_identifiers(), IDENTIFIER_INPUTS, "string"
    )


def _find_mismatches(
    spark: SparkSession,
    location: str,
    derived_exprs: dict[str, str],
    input_cols: Sequence[str],
    sql_type: str,
) -> DataFrame:
    sheet_rows = read_sheet_values(spark, location, *input_cols, *derived_exprs)
    recomputed_rows = sheet_rows.selectExpr(
        ROW_NO,
        *derived_exprs,
        *(f"{expr} AS derived_{name}" for name, expr in derived_exprs.items()),
    )
    stack_args = (
        f"'{FIELD_BY_NAME[name].column}', {sql_type}({name}), {sql_type}(derived_{name})"
        for name in derived_exprs
    )
    unpivot_expr = f"stack({len(derived_exprs)}, {', '.join(stack_args)}) AS (field_name, reported, derived)"
    return recomputed_rows.selectExpr(ROW_NO, unpivot_expr).filter(
        "derived IS NOT NULL AND reported IS DISTINCT FROM derived"
    )


def batch_stream_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the sheet with the message feed: which sources have each call, and whether container counts match."""
    columns = (CALL.key, "containers_handled")
    sheet_rows = read_sheet_values(spark, location, *columns)
    messages = repartition_if_needed(FolderTopic.at(spark, location).read(spark))
    stream_rows = (
        parse_message_values(messages, *columns).select(OFFSET, *columns).distinct()
    )
    calls = (
        union_all([sheet_rows, stream_rows])
        .groupBy(CALL.key)
        .agg(
            F.count(ROW_NO).alias("sheet_rows"),
            F.count(OFFSET).alias("stream_messages"),
            F.expr(
                f"max(containers_handled) FILTER (WHERE {OFFSET} IS NULL) AS sheet_containers"
            ),
            F.expr(
                f"max(containers_handled) FILTER (WHERE {OFFSET} IS NOT NULL) AS stream_containers"
            ),
        )
    )
    match_status = (
        F.when(F.col("stream_messages") == 0, "sheet_only")
        .when(F.col("sheet_rows") == 0, "stream_only")
        .when(F.col("sheet_containers").eqNullSafe(F.col("stream_containers")), "same")
        .otherwise("different")
    )
    return calls.filter(F.col(CALL.key).isNotNull()).withColumn("verdict", match_status)
