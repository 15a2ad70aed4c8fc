"""Input table definitions: schemas, keys and readers.

A data folder stores each table as `<name>.parquet` or `<name>.csv`, either of which may be a
single file or a folder of files.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from tallyhouse.errors import InputError
from tallyhouse.functions.parsing import parse_observation
from tallyhouse.sources.csv_files import read_csv_text, read_csv_typed
from tallyhouse.sources.folders import exists

FORMATS = ("parquet", "csv")
FILES_PER_BATCH = 1_000


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a named input table.

    Attributes:
        columns: maps column names to Spark types, in CSV column order.
        key: the primary key columns.
        not_null: additional columns that must not be null.
        csv_names: None to read CSV columns by position, where an invalid value is an error.
            Otherwise columns are matched by header, unparseable values become null, and this
            maps headers to column names where they differ.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    csv_names: Mapping[str, str] | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, data_dir: str, file_format: str = "parquet") -> str:
        """Return the table's path within a data folder."""
        return f"{data_dir}/{self.name}.{file_format}"

    def stored_format(self, spark: SparkSession, data_dir: str) -> str | None:
        """Return the first of `FORMATS` in which the table exists in the data folder, or None."""
        return next(
            (fmt for fmt in FORMATS if exists(spark, self.path(data_dir, fmt))), None
        )

    def read(
        self, spark: SparkSession, data_dir: str, input_format: str | None = None
    ) -> DataFrame:
        """Read the table with its declared schema, detecting the format if none is given."""
        input_format = input_format or self.stored_format(spark, data_dir)
        if input_format is None:
            raise InputError(
                f"{data_dir} holds neither {self.name}.parquet nor {self.name}.csv"
            )
        if input_format not in FORMATS:
            raise InputError(
                f"the input format must be one of {FORMATS}, not {input_format!r}"
            )
        path = self.path(data_dir, input_format)
        if input_format == "parquet":
            return spark.read.schema(self.schema).parquet(path)
        return self._read_csv(spark, path)

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like `read`, but use the schema stored in Parquet files instead of the declared one."""
        if self.stored_format(spark, data_dir) == "parquet":
            return spark.read.parquet(self.path(data_dir))
        return self.read(spark, data_dir)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's Parquet files as a stream, oldest first."""
        if not exists(spark, self.path(data_dir)):
            raise InputError(
                f"{data_dir} holds no {self.name}.parquet, not even an empty folder"
            )
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        # A file stream treats a plain path as a folder, whereas a glob also matches a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")

    def _read_csv(self, spark: SparkSession, path: str) -> DataFrame:
        if self.csv_names is None:
            return read_csv_typed(spark, path, self.columns)
        raw_df = read_csv_text(spark, path).withColumnsRenamed(dict(self.csv_names))
        if missing_columns := [
            name for name in self.columns if name not in raw_df.columns
        ]:
            raise InputError(f"{path} has no column for {', '.join(missing_columns)}")
        return raw_df.select(
            *(_parse_column(*column) for column in self.columns.items())
        )


def read_all(
    spark: SparkSession, data_dir: str, *tables: Table, input_format: str | None = None
) -> list[DataFrame]:
    """Read several tables from the same data folder."""
    return [table.read(spark, data_dir, input_format) for table in tables]


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Create or replace a temp view for each table in the data folder and return the view names."""
    existing_tables = [
        table for table in ALL_TABLES if table.stored_format(spark, data_dir)
    ]
    for table in existing_tables:
        table.read(spark, data_dir).createOrReplaceTempView(table.name)
    return [table.name for table in existing_tables]


def _parse_column(name: str, data_type: str) -> Column:
    # DataFrame libraries write integers as `3.0` when the column has missing values.
    text_col = (
        regexp_replace(name, r"\.0*+\z", "") if data_type in ("int", "bigint") else name
    )
    return parse_observation(text_col, data_type).alias(name)


JOBS = Table(
    "jobs",
    {
        "user_id": "string",
        "job_id": "string",
        "posted_date": "date",
        "booked_date": "date",
        "area": "string",
    },
    key=("job_id",),
    not_null=("user_id",),
)
JOB_UPDATES = Table(
    "job_updates",
    {
        "update_id": "bigint",
        **JOBS.columns,
        "changed_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
    },
)
BIDS = Table(
    "bids",
    {
        "job_id": "string",
        "provider_id": "string",
        "rev_cents": "int",
        "time_hours": "double",
        "bid_type": "string",
    },
)
CATEGORIES = Table(
    "categories", {"user_id": "string", "channel": "string"}, key=("user_id",)
)

ASSIGNMENT = Table(
    "gma_assignment", {"gma": "bigint", "gma_group": "int"}, key=("gma",), csv_names={}
)
AD_SPEND = Table(
    "ad_spend",
    {
        "gma": "bigint",
        "obs_date": "date",
        "ad_clicks": "bigint",
        "cost_clicks": "double",
    },
    key=("gma", "obs_date"),
    csv_names={"date": "obs_date"},
)
SALES = Table(
    "gma_sales",
    {"gma": "bigint", "obs_date": "date", "sales": "double"},
    key=("gma", "obs_date"),
    csv_names={"date": "obs_date"},
)

_PASSENGER_COLUMNS = {
    "pclass": "int",
    "name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
TRAINING = Table(
    "passengers_train",
    {"passenger_id": "bigint", "survived": "int", **_PASSENGER_COLUMNS},
    key=("passenger_id",),
    csv_names={"passengerid": "passenger_id"},
)
HOLDOUT = Table(
    "passengers_holdout",
    {"passenger_id": "bigint", **_PASSENGER_COLUMNS},
    key=("passenger_id",),
    csv_names={"passengerid": "passenger_id"},
)

CSV_LINES = Table(
    "csv_lines",
    {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    key=("line_id",),
)

ALL_TABLES = (
    JOBS,
    JOB_UPDATES,
    BIDS,
    CATEGORIES,
    ASSIGNMENT,
    AD_SPEND,
    SALES,
    TRAINING,
    HOLDOUT,
    CSV_LINES,
)
