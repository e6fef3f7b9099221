"""Compute column and relationship statistics for plain tables that have no precomputed statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from cataloom.operators.groups import union_all
from cataloom.session import run_in_parallel
from cataloom.sources.parquet import literal_rows, table_path

PROFILED_TABLES = (
    "customer",
    "orders",
    "lineitem",
    "part",
    "supplier",
    "events",
    "documents",
)

DECLARED_RELATIONSHIPS = (
    "nation.n_regionkey=region.r_regionkey",
    "customer.c_nationkey=nation.n_nationkey",
    "supplier.s_nationkey=nation.n_nationkey",
    "orders.o_custkey=customer.c_custkey",
    "events.user_id=customer.c_custkey",
    "lineitem.l_orderkey=orders.o_orderkey",
    "lineitem.l_partkey=part.p_partkey",
    "lineitem.l_suppkey=supplier.s_suppkey",
    "labels.doc_id=documents.doc_id",
)

# HLL sketches with 2**16 buckets are exact for small sets and accurate to about 0.5% for large ones.
HLL_LG_CONFIG_K = 16


class _Relationship(NamedTuple):
    from_table: str
    from_column: str
    to_table: str
    to_column: str


def profile_table_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Compute exact row, null and distinct counts for every column.

    Each column is scanned separately, so the data is read only once and each shuffled row holds
    a single value. Map-side aggregation prevents skew from frequent values.
    """
    table_dfs = _read_tables(spark, data_dir, tables)
    columns = [
        (table, column) for table in table_dfs for column in table_dfs[table].columns
    ]
    values = union_all(
        _to_typed_slots(table_dfs[table], column, index)
        for index, (table, column) in enumerate(columns)
    )
    counts = (
        _aggregate_by_value(values, F.count("*").alias("uses"))
        .groupBy("number")
        .agg(
            F.sum("uses").alias("row_count"),
            F.expr("sum(uses) FILTER (WHERE is_null) AS null_count"),
            F.expr("count_if(NOT is_null) AS cardinality"),
        )
    )
    return _attach_names(counts, ("table_name", "column_name"), columns)


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts in one pass per table.

    Only fixed-size sketches are shuffled.
    """

    def build_stats_sql(field: StructField) -> str:
        value_sql = _normalize_value_sql(field)
        sketch_sql = f"hll_sketch_agg(nvl2({value_sql}, xxhash64({value_sql}), NULL), {HLL_LG_CONFIG_K})"
        return f"struct(count({value_sql}) AS present, hll_sketch_estimate({sketch_sql}) AS estimate)"

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        totals = df.selectExpr(
            "count(*) AS row_count",
            f"array({', '.join(map(build_stats_sql, df.schema))}) AS figures",
        )
        column_stats = F.explode(F.map_from_arrays(F.lit(df.columns), "figures")).alias(
            "column_name", "counted"
        )
        return totals.select(F.lit(name).alias("table_name"), column_stats, "row_count")

    return union_all(
        profile_table(*table) for table in _read_tables(spark, data_dir, tables).items()
    ).selectExpr(
        *("table_name", "column_name", "row_count"),
        "row_count - counted.present AS null_count",
        "least(counted.estimate, counted.present) AS approx_cardinality",
    )


def verify_declared_relationships(
    spark: SparkSession,
    data_dir: str,
    relationships: Sequence[str] = DECLARED_RELATIONSHIPS,
) -> DataFrame:
    """Check the referential integrity of relationships given as `table.column=table.column`.

    Reports null and unmatched foreign keys, and whether any foreign key value is duplicated. Both
    sides are counted per value in a single aggregation, which avoids joining the tables.
    """
    foreign_keys = [
        _Relationship(
            *(part for side in spec.split("=") for part in side.split(".", 1))
        )
        for spec in relationships
    ]
    table_dfs = _read_tables(
        spark,
        data_dir,
        (table for fk in foreign_keys for table in (fk.from_table, fk.to_table)),
    )
    sources = union_all(
        _to_typed_slots(table_dfs[fk.from_table], fk.from_column, i)
        for i, fk in enumerate(foreign_keys)
    )
    targets = union_all(
        _to_typed_slots(table_dfs[fk.to_table], fk.to_column, i)
        for i, fk in enumerate(foreign_keys)
    )
    values = union_all(
        [
            sources.withColumn("is_use", F.lit(True)),
            targets.withColumn("is_use", F.lit(False)),
        ]
    )
    counts = (
        _aggregate_by_value(
            values,
            F.count_if("is_use").alias("uses"),
            F.bool_and("is_use").alias("is_unmatched"),
        )
        .groupBy("number")
        .agg(
            F.sum("uses").alias("from_rows"),
            F.expr("sum(uses) FILTER (WHERE is_null) AS null_rows"),
            F.expr(
                "sum(uses) FILTER (WHERE is_unmatched AND NOT is_null) AS unmatched_rows"
            ),
            F.expr("count_if(is_unmatched AND NOT is_null) AS unmatched_values"),
            F.expr("count_if(uses > 1 AND NOT is_null) AS repeated_values"),
        )
    )
    return _attach_names(counts, _Relationship._fields, foreign_keys).selectExpr(
        "* EXCEPT (repeated_values)",
        "if(repeated_values > 0, 'M:1', '1:1') AS cardinality",
    )


def _read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    names = list(dict.fromkeys(names))
    readers = (
        partial(spark.read.parquet, table_path(data_dir, name)) for name in names
    )
    return dict(zip(names, run_in_parallel(spark, *readers)))


def _to_typed_slots(df: DataFrame, column: str, index: int) -> DataFrame:
    """Project a column into a per-type slot, with `index` as `number`, so many columns fit one narrow union.

    Long strings are replaced by their SHA-256 digest, which is too long to collide with an unhashed string.
    """
    field = df.schema[column]
    value_sql = _normalize_value_sql(field)
    slot_type = field.dataType.simpleString()
    if isinstance(field.dataType, StringType):
        value_sql = (
            f"if(octet_length({value_sql}) < 64, {value_sql}, sha2({value_sql}, 256))"
        )
        slot_type = "string"
    elif isinstance(field.dataType, IntegralType):
        value_sql = f"bigint({value_sql})"
        slot_type = "bigint"
    return df.selectExpr(
        f"{index} AS number", f"{value_sql} AS {_quote_identifier('slot ' + slot_type)}"
    )


def _aggregate_by_value(values: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by `number` and value, flagging null groups with `is_null`."""
    slots = [
        _quote_identifier(name) for name in values.columns if name.startswith("slot ")
    ]
    is_null = F.expr(" AND ".join(f"{slot} IS NULL" for slot in slots))
    return (
        values.groupBy("number", *slots).agg(*aggregates).withColumn("is_null", is_null)
    )


def _attach_names(
    counts: DataFrame, name_columns: Sequence[str], names: Sequence[tuple]
) -> DataFrame:
    """Replace each `number` with its entry in `names`, filling missing counts with zero."""
    name_lookup = literal_rows(
        counts.sparkSession,
        number=range(len(names)),
        **dict(zip(name_columns, zip(*names))),
    )
    return name_lookup.join(counts, "number", "left").drop("number").fillna(0)


def _normalize_value_sql(field: StructField) -> str:
    """Return SQL for a column's value, normalizing NaN to null and -0.0 to 0.0."""
    if isinstance(field.dataType, FloatType | DoubleType):
        return f"nanvl(double({_quote_identifier(field.name)}), NULL) + 0d"
    return _quote_identifier(field.name)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
