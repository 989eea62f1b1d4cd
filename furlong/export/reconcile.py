"""What a receiver of the exported files holds, and where it differs from the current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.export import delta as D
from furlong.export.jobs import ExportSpec
from furlong.export.sink import CSV_OPTIONS


def received_rows(spark: SparkSession, spec: ExportSpec, schema: T.StructType, out_root: str) -> DataFrame:
    """The receiver's table, made from the delivered files alone: per key the row of the latest run that sent it.

    `schema` gives the types of the exported fields.  Runs are ordered by the instant in their folder's name.  Texts
    may hold quotes, commas and line breaks; a value that does not fit its type fails the job.
    """
    files = (spark.read.schema(T.StructType([schema[f] for f in spec.fields]))
             .options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST", enforceSchema="false")
             .csv(f"{out_root.rstrip('/')}/{spec.table}/*/files/*.csv"))
    run = F.element_at(F.split("_metadata.file_path", "/"), -3).alias("run")
    latest = F.max(F.struct(run, F.struct(*spec.fields).alias("row"))).alias("latest")
    return files.groupBy(F.col(spec.key).alias("_key")).agg(latest).select("latest.row.*")


def reconcile(received: DataFrame, current: DataFrame, spec: ExportSpec) -> DataFrame:
    """Keys at which the receiver's table differs from the rows of `current` that an export accepts.

    `finding` is missing (current, never received), outdated (a field other than the audit columns differs) or
    deleted (received, no longer current).  NULL and '' are equal, since the files hold both as an empty field.
    """
    good, _ = D.quarantine(current, spec.key, spec.require)
    fields = [f for f in spec.fields if f not in (spec.key, *D.AUDIT_COLUMNS)]
    text = {f.name for f in current.schema if isinstance(f.dataType, T.StringType)}

    def side(rows: DataFrame, name: str) -> DataFrame:
        values = [F.nullif(F.col(f), F.lit("")).alias(f) if f in text else F.col(f) for f in fields]
        return rows.select(spec.key, F.struct(*values).alias(name))

    finding = (F.when(F.col("held").isNull(), "missing").when(F.col("wanted").isNull(), "deleted")
               .when(~F.col("held").eqNullSafe(F.col("wanted")), "outdated"))
    return (side(received, "held").join(side(good, "wanted"), spec.key, "full")
            .select(spec.key, finding.alias("finding")).where("finding is not null"))
