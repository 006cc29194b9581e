"""Loading a delivery into a filled warehouse, with lines that cannot be loaded set aside.

A delivery is a set of export files.  The warehouse keeps the names of the files it has taken in,
and this record, the new dimension members, the new facts and the quarantined lines all become
visible in one version.  So a stop at any point has loaded nothing, and files that come twice
are counted once.  The record also names the version that a delivery was added to, so a faulty
delivery can be replaced as if it had never come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.cleaning import clean_invoice_lines
from starloom.operators.keys import max_key
from starloom.operators.quality import raw_rule_flags, storage_rule_flags, with_reasons
from starloom.plans.warehouse import discard_staged, extend_star, observed_write
from starloom.rules import DELIVERY_DATE_LAYOUTS, FEE_CODES
from starloom.schemas import DIMENSIONS, FACTS, RAW_SCHEMA, TableSpec
from starloom.sources.tables import NextVersion, current_version, read_table
from starloom.sources.workspace import discard, stage_parquet

_LINE = [T.StructField("src_order", T.LongType()), T.StructField("src_file", T.StringType())]

#: Files with their lines, the version that loaded them and the one before it.
LOADED_FILES = TableSpec(
    "loaded_files", T.StructType([_LINE[1], *[T.StructField(name, T.LongType()) for name in ("lines", "version", "base")]]), "src_file"
)
QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    T.StructType([*_LINE, *RAW_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType()))]),
    "src_order",
)

REPORT_COLUMNS = ("lines_read", "lines_quarantined", "new_customers", "new_products", "new_countries", "new_dates",
                  "sales_added", "fees_added", "adjustments_added", "sales_total")


class LaterLoadError(RuntimeError):
    """Other loads build on the delivery to be replaced; nothing was changed."""


def unloaded_lines(raw: DataFrame, loaded: DataFrame) -> DataFrame:
    """Lines of files that the table of loaded files does not name."""
    known = loaded.select(F.col("src_file").alias("_loaded"))
    return raw.join(known, F.col("src_file").eqNullSafe(F.col("_loaded")), "left_anti")


def load_delivery(spark: SparkSession, raw: DataFrame, warehouse: str, fee_codes=FEE_CODES,
                  layouts=DELIVERY_DATE_LAYOUTS) -> DataFrame:
    """Add the lines of new export files to the warehouse; returns one row of counts.

    Lines that break a rule go to the table ``quarantined_lines`` as they came, with all their
    reasons.  All others are cleaned, unseen dimension members are inserted with keys after the
    stored ones, and the facts join those stored.  Rows stored before stay as they are.
    """
    return _load(spark, raw, NextVersion(spark, warehouse), fee_codes, layouts)


def replace_delivery(spark: SparkSession, raw: DataFrame, warehouse: str, fee_codes=FEE_CODES,
                     layouts=DELIVERY_DATE_LAYOUTS) -> DataFrame:
    """Put corrected files in the place of the delivery that brought them; returns one row of counts.

    The warehouse ends as if only the corrected lines had been loaded, down to the keys of new
    members and the quarantined lines.  Readers see the faulty delivery until then.  It must be the
    latest load, since later ones may use its members, and ``raw`` replaces all of its files.
    """
    known = read_table(spark, warehouse, LOADED_FILES, missing_ok=True)
    files = raw.select("src_file").distinct()
    found = known.join(files, "src_file", "left_semi").select("version", "base").distinct().collect()
    if not found:
        raise ValueError("none of these files is loaded")
    if len(found) > 1 or found[0]["version"] != current_version(spark, warehouse):
        raise LaterLoadError("the files come from several deliveries, or other loads followed")
    return _load(spark, raw, NextVersion(spark, warehouse, base=found[0]["base"]), fee_codes, layouts)


def _load(spark: SparkSession, raw: DataFrame, prepared: NextVersion, fee_codes, layouts) -> DataFrame:
    with prepared as version:
        flags = {**raw_rule_flags(fee_codes=fee_codes, layouts=layouts), **storage_rule_flags()}
        lines = stage_parquet(with_reasons(unloaded_lines(raw, version.read(LOADED_FILES)), flags), "delivered-lines")
        broken = F.size("reasons") > 0
        clean = stage_parquet(clean_invoice_lines(lines.filter(~broken), strict=False, layouts=layouts), "clean-lines")
        star, members = extend_star(spark, clean, {spec.name: version.read(spec) for spec in DIMENSIONS}, fee_codes)
        stored = {spec.name: version.read(spec) for spec in FACTS}
        facts = star.routed.facts({spec.name: max_key(stored[spec.name], spec.primary_key) + 1 for spec in FACTS})

        added = {spec.name: observed_write(version, members[spec.name], spec.name, "append", False)[0] for spec in DIMENSIONS}
        added |= {spec.name: observed_write(version, facts[spec.name], spec.name, "append", False)[0] for spec in FACTS}
        version.write(lines.filter(broken), QUARANTINED_LINES, "append")
        files = lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"))
        version.write(files.withColumns({"version": F.lit(version.number), "base": F.lit(version.base)}), LOADED_FILES, "append")
        read, aside = lines.agg(F.count(F.lit(1)), F.count_if(broken)).first()
        counts = (read, aside, *(added[name] for name in ("dim_customer", "dim_product", "dim_country", "dim_date")),
                  *(added[spec.name] for spec in FACTS), stored["fact_sales"].count() + added["fact_sales"])
    discard_staged(clean, star)
    discard(lines)
    return spark.createDataFrame([counts], ", ".join(f"{name} bigint" for name in REPORT_COLUMNS))
