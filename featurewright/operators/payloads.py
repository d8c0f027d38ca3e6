"""Scoring payloads: decode logged JSON requests into rows and encode rows as payloads.

Two request forms are understood:

* split: ``{"columns": [names], "data": [[values], ...]}`` -- record ``i`` is
  ``data[i]``, values matched to ``columns`` by position;
* columnar: ``{"inputs": {name: [values], ...}}`` -- record ``i`` is element
  ``i`` of every list (all lists must have the same length).

Payloads are parsed once into Spark's VARIANT type, so JSON numbers, strings
and nulls stay distinguishable; everything runs as native expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.hashing import unit_hash
from featurewright.operators.order import global_position

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_payloads(df: DataFrame, payload: str, features: Sequence[str]) -> DataFrame:
    """Add ``_form`` ('split', 'columnar' or NULL when undecodable), ``_records``
    (array of records, each an array of one VARIANT per feature, NULL when the
    feature is absent) and ``_has`` (per feature: does the request name it)."""
    v = F.try_parse_json(F.col(payload))
    cols = F.try_variant_get(v, "$.columns", "array<string>")
    data = F.try_variant_get(v, "$.data", "array<array<variant>>")
    inputs = F.try_variant_get(v, "$.inputs", "map<string,array<variant>>")
    staged = df.withColumns({"_cols": cols, "_data": data, "_inputs": inputs})
    lengths = F.array_distinct(F.transform(F.map_values("_inputs"), lambda x: F.size(x)))
    is_split = F.col("_cols").isNotNull() & F.col("_data").isNotNull()
    is_columnar = F.col("_inputs").isNotNull() & (F.size(lengths) <= 1)
    form = F.when(is_split, F.lit("split")).when(is_columnar, F.lit("columnar"))

    def split_record(row: Column) -> Column:
        items = []
        for f in features:
            pos = F.array_position(F.col("_cols"), F.lit(f))
            items.append(F.when(pos > 0, F.try_element_at(row, pos.cast("int"))))
        return F.array(*items)

    n_columnar = F.coalesce(F.element_at(lengths, 1), F.lit(0))

    def columnar_record(_x: Column, i: Column) -> Column:
        return F.array(*[F.try_element_at(F.col("_inputs")[F.lit(f)], i + 1) for f in features])

    records = (
        F.when(is_split, F.transform(F.col("_data"), split_record))
        .when(is_columnar, F.transform(F.array_repeat(F.lit(0), n_columnar.cast("int")), columnar_record))
    )
    has = F.when(is_split, F.array(*[F.array_contains(F.col("_cols"), F.lit(f)) for f in features])).when(
        is_columnar, F.array(*[F.map_contains_key(F.col("_inputs"), F.lit(f)) for f in features])
    )
    return staged.withColumns({"_form": form, "_records": records, "_has": has}).drop("_cols", "_data", "_inputs")


def is_number(val: Column) -> Column:
    return val.isNotNull() & F.schema_of_variant(val).rlike(_NUMERIC_TYPES)


def is_json_null(val: Column) -> Column:
    return val.isNotNull() & F.is_variant_null(val)


def decode_records(parsed: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per record of each decodable request: ``keep`` columns, ``record``
    (0-based), one double per feature (NULL for null, missing or non-number
    values) and ``bad_values`` (non-number, non-null values in the record)."""
    rows = parsed.where(F.col("_form").isNotNull()).select(
        *keep, F.posexplode("_records").alias("record", "_vals")
    )
    vals = [F.col("_vals")[i] for i in range(len(features))]
    bad = sum((vals[i].isNotNull() & ~is_json_null(vals[i]) & ~is_number(vals[i])).cast("int") for i in range(len(features)))
    return rows.select(
        *keep,
        F.col("record").cast("int").alias("record"),
        *[F.when(is_number(v), F.try_variant_get(v, "$", "double")).alias(f) for v, f in zip(vals, features)],
        bad.cast("int").alias("bad_values"),
    )


def undecodable(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    return parsed.where(F.col("_form").isNull()).select(*keep)


def validate_records(parsed: DataFrame, signature: Sequence[tuple[str, str]]) -> DataFrame:
    """Per signature column: records, requests lacking it, JSON nulls, values that do not fit.

    A value fits a ``double`` column when it is a JSON number, and an integer
    column when it is a whole JSON number.
    """
    ok = parsed.where(F.col("_form").isNotNull())
    per_request = ok.select(F.posexplode(F.col("_has")).alias("_i", "_present")).groupBy("_i").agg(
        F.count(F.when(~F.col("_present"), 1)).alias("requests_missing")
    )
    records = ok.select(F.explode("_records").alias("_vals"))
    # Every record holds one cell per signature column, so the cell count of a
    # column is the record count.
    cells = records.select(F.posexplode("_vals").alias("_i", "_v"))
    v = F.col("_v")
    whole = F.try_variant_get(v, "$", "double")
    fit_expr = F.lit(False)
    for i, (_, t) in enumerate(signature):
        cond = is_number(v) & (whole == F.floor(whole)) if t in ("int", "integer", "bigint", "long") else is_number(v)
        fit_expr = F.when(F.col("_i") == i, cond).otherwise(fit_expr)
    per_cell = cells.groupBy("_i").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_json_null(v), 1)).alias("null_values"),
        F.count(F.when(v.isNotNull() & ~is_json_null(v) & ~fit_expr, 1)).alias("bad_values"),
    )
    sig = ok.sparkSession.createDataFrame(
        [(i, n, t) for i, (n, t) in enumerate(signature)], "_i int, column string, type string"
    )
    out = sig.join(per_request, "_i", "left").join(per_cell, "_i", "left")
    return out.orderBy("_i").select(
        "column",
        "type",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("requests_missing", F.lit(0)).cast("long").alias("requests_missing"),
        F.coalesce("null_values", F.lit(0)).cast("long").alias("null_values"),
        F.coalesce("bad_values", F.lit(0)).cast("long").alias("bad_values"),
    )


def encode_split_payloads(
    spark: SparkSession, df: DataFrame, features: Sequence[str], batch_size: int = 100, seed: int = 0
) -> DataFrame:
    """Split-form JSON payloads of at most ``batch_size`` records each.

    Rows get consecutive whole-table positions (ordered by a seeded row hash),
    and position ``div batch_size`` is the batch, so every batch but the last is
    full.  NULL and NaN become JSON null; doubles are written in shortest
    round-trip form.
    """
    hashed = df.select(*features).withColumn("_h", unit_hash(seed, *features))
    numbered = global_position(spark, hashed, ["_h"], "_pos")
    values = [F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")) for f in features]
    rows = numbered.select((F.col("_pos") / F.lit(batch_size)).cast("long").alias("batch_id"),
                           F.struct(F.col("_pos"), F.array(*values).alias("v")).alias("_r"))
    batches = rows.groupBy("batch_id").agg(F.array_sort(F.collect_list("_r")).alias("_rs"))
    payload = F.to_json(
        F.struct(
            F.array(*[F.lit(f) for f in features]).alias("columns"),
            F.transform("_rs", lambda r: r["v"]).alias("data"),
        )
    )
    return batches.select("batch_id", F.size("_rs").cast("int").alias("rows"), payload.alias("payload"))
