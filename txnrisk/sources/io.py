"""Typed readers and writers for the scoring tables.

Every reader finds columns by **name**, in any order, ignores extra columns and
casts each one to its declared type; a value that cannot be read as its type
becomes null. Nothing is trimmed, case-folded or validated: an upper-case
account id stays upper case and simply matches nothing spelled in lower case.

Files may be Parquet (the default) or CSV with a header. CSV is read as text
and cast by name, because an explicit CSV schema would bind by position.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG

# Column name -> Spark SQL type of the transfer log, in output order.
TRANSFER_COLUMNS = (
    ("from_acct", "string"),
    ("from_acct_type", "int"),
    ("to_acct", "string"),
    ("to_acct_type", "int"),
    ("is_self_txn", "string"),
    ("txn_amt", "double"),
    ("txn_date", "int"),
    ("currency_type", "string"),
    ("channel_type", "string"),
)

TABLE_NAMES = ("transfers", "alert_accounts", "target_accounts",
               "pred_current", "pred_previous")

# Spark reads a quoted empty field as null too, unless it stands for some other text.
_QUOTED_EMPTY = "\x00"


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.lower().rstrip("/").endswith(".csv") else "parquet"


def read_raw(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a Parquet or header-CSV table without touching its columns.

    A CSV path may name one file or a folder of part files; empty fields are
    null, unless they are quoted.
    """
    fmt = _format_of(path, fmt)
    rows = spark.read.format(fmt).options(**read_options(fmt)).load(path)
    return with_empty_text(rows) if fmt == "csv" else rows


def read_options(fmt: str) -> dict[str, str]:
    """Reader options of a file format, for files at rest and for streams of them."""
    if fmt != "csv":
        return {}
    return {"header": "true", "inferSchema": "false", "mode": "PERMISSIVE", "emptyValue": _QUOTED_EMPTY}


def with_empty_text(rows: DataFrame) -> DataFrame:
    """CSV rows with quoted empty fields as empty text."""
    return rows.select(*[F.replace(F.col(f"`{name}`"), F.lit(_QUOTED_EMPTY), F.lit("")).alias(name)
                         for name in rows.columns])


def typed_columns(df: DataFrame, columns) -> list[Column]:
    """Select ``(name, type)`` columns by name, cast with null for unreadable values.

    A column that has its type already is taken as it is, so that filters on it
    reach the files.
    """
    present = {f.name: f.dataType.simpleString() for f in df.schema}
    missing = [name for name, _ in columns if name not in present]
    if missing:
        raise ValueError(f"input lacks required columns {missing}; has {sorted(present)}")
    out = []
    for name, sql_type in columns:
        if present[name] == sql_type != "double":
            out.append(F.col(name))
            continue
        col = F.col(name).try_cast("double" if sql_type == "int" else sql_type)
        if sql_type == "double":
            # A NaN amount is treated as missing, like an empty field.
            col = F.when(~F.isnan(col), col)
        if sql_type == "int":
            # A column with gaps is often written with decimals: 1.0 is 1, and 1.5 no integer.
            col = F.when(col == F.floor(col), col.try_cast("int"))
        out.append(col.alias(name))
    return out


def load_transfers(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The transfer log as the nine typed columns every job uses."""
    raw = read_raw(spark, path, fmt)
    return raw.select(*typed_columns(raw, TRANSFER_COLUMNS))


def load_alerts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Already flagged accounts, one row per input row (repeats kept)."""
    raw = read_raw(spark, path, fmt)
    return raw.select(*typed_columns(raw, (("acct", "string"),)))


def clean_transfers(spark: SparkSession, path: str, fmt: str | None = None,
                    home_currency: str = DEFAULT_CONFIG.home_currency) -> DataFrame:
    """The transfer log with each transfer once, and why it cannot be used, if so.

    Repeated deliveries, equal in all columns, become one row with their number
    as ``copies``. The home currency is spelled one way, and a NaN amount is
    null. ``reason`` is ``no receiver``, ``no amount`` or null.
    """
    raw = read_raw(spark, path, fmt)
    columns = (*TRANSFER_COLUMNS[:7], ("txn_time", "string"), *TRANSFER_COLUMNS[7:])
    currency = F.col("currency_type")
    rows = raw.select(*typed_columns(raw, columns)).withColumn(
        "currency_type", F.when(F.upper(currency) == home_currency, home_currency).otherwise(currency))
    reason = F.when(F.col("to_acct").isNull(), "no receiver").when(F.col("txn_amt").isNull(), "no amount")
    return (rows.groupBy(*[name for name, _ in columns]).agg(F.count("*").alias("copies"))
            .withColumn("reason", reason))


def write_clean_transfers(rows: DataFrame, path: str, quarantine: str) -> None:
    """Write usable transfers by day to a new table at ``path``, the others to ``quarantine``.

    Rows are brought together by day, and days too large for one file are split.
    """
    (rows.where("reason IS NULL").drop("reason").hint("rebalance", "txn_date")
     .write.partitionBy("txn_date").parquet(path))
    rows.where("reason IS NOT NULL").write.parquet(quarantine)


def load_alert_days(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """``(acct, flag_day)``: each flagged account once, with the first day it was flagged.

    Rows without an account or a day are left out.
    """
    raw = read_raw(spark, path, fmt)
    return (raw.select(*typed_columns(raw, (("acct", "string"), ("event_date", "int"))))
            .where("acct IS NOT NULL AND event_date IS NOT NULL")
            .groupBy("acct").agg(F.min("event_date").alias("flag_day")))


def load_targets(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Accounts that need a label, one row per input row (repeats kept)."""
    raw = read_raw(spark, path, fmt)
    return raw.select(*typed_columns(raw, (("acct", "string"),)))


def label_as_int(col: Column) -> Column:
    """A label written as ``1``, ``1.0``, ``0`` or ``0.0`` as an integer; blanks stay null."""
    return col.try_cast("double").try_cast("int")


def load_predictions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A prediction run ``(acct, label)``, accepting whole or decimal labels."""
    raw = read_raw(spark, path, fmt)
    missing = [c for c in ("acct", "label") if c not in raw.columns]
    if missing:
        raise ValueError(f"prediction table lacks columns {missing}")
    return raw.select(F.col("acct").try_cast("string").alias("acct"),
                      label_as_int(F.col("label")).alias("label"))


def write_predictions(pred: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``acct,label`` CSV text with a header, replacing earlier output.

    Labels are written as integers and a null label as an empty field. Ids keep
    their white space, and an empty id is quoted to tell it from a null. The
    output is a folder of part files written in parallel; ``single_file``
    funnels the rows through one task and is meant for small hand-offs only.
    """
    out = pred.select(F.col("acct").cast("string"), label_as_int(F.col("label")).alias("label"))
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite")
        .option("header", "true")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_written_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read back a prediction folder written by :func:`write_predictions`."""
    return load_predictions(spark, path, fmt="csv")


class TableSet:
    """The five scoring tables of one data folder, loaded by name.

    ``<dir>/<name>.parquet`` is tried first, then ``<dir>/<name>.csv``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> tuple[str, str]:
        base = f"{self.data_dir}/{name}"
        try:
            self.spark.read.parquet(f"{base}.parquet").schema
            return f"{base}.parquet", "parquet"
        except AnalysisException:
            return f"{base}.csv", "csv"

    def _load(self, loader, name):
        path, fmt = self.path(name)
        return loader(self.spark, path, fmt)

    def clean_transfers(self) -> DataFrame:
        return self._load(clean_transfers, "transfers")

    def transfers(self) -> DataFrame:
        return self._load(load_transfers, "transfers")

    def alerts(self) -> DataFrame:
        return self._load(load_alerts, "alert_accounts")

    def alert_days(self) -> DataFrame:
        return self._load(load_alert_days, "alert_accounts")

    def targets(self) -> DataFrame:
        return self._load(load_targets, "target_accounts")

    def pred_current(self) -> DataFrame:
        return self._load(load_predictions, "pred_current")

    def pred_previous(self) -> DataFrame:
        return self._load(load_predictions, "pred_previous")
