"""Readers for the raw files landed by the ingestion stages: delimited text, JSON,
the public station datasets and the incident log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

# Null tokens of the delimited-file presets.
SEMICOLON_NULLS = ["", "NULL", "null", "NA", "-200"]
COMMA_NULLS = ["", "NULL", "null", "NA", "N/A"]


def _typed(col: Column, dtype: DataType, null_tokens: list[str], decimal_comma: bool) -> Column:
    text = F.trim(col)
    text = F.when(text.isin(*null_tokens) | text.isNull(), F.lit(None)).otherwise(text)
    if isinstance(dtype, StringType):
        return text
    if decimal_comma and dtype.typeName() in ("double", "float", "decimal"):
        text = F.regexp_replace(text, ",", ".")
    return text.try_cast(dtype)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   null_tokens: list[str] | None = None, decimal_comma: bool = False,
                   header: bool = True) -> DataFrame:
    """Delimited files with a header, optional quotes, trimmed values and a *set* of null
    tokens. Everything is read as text first (the reader's ``nullValue`` takes one
    token only), then tokens become null and values are cast with ``try_cast``;
    ragged rows get nulls for missing fields."""
    null_tokens = COMMA_NULLS if null_tokens is None else null_tokens
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (spark.read.option("header", header).option("sep", sep).option("quote", '"')
           .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", True)
           .option("ignoreTrailingWhiteSpace", True).schema(text_schema).csv(path))
    return raw.select(*[_typed(F.col(f.name), f.dataType, null_tokens, decimal_comma).alias(f.name)
                        for f in schema.fields])


def tolerant_load(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                  header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Load and keep going past bad rows: returns (good rows, rejected raw lines).

    Rows the CSV parser cannot fit to ``schema`` land in ``_corrupt_record``; they
    are split off (and can be counted) instead of failing the load."""
    with_corrupt = StructType(schema.fields + [StructField("_corrupt_record", StringType(), True)])
    df = (spark.read.option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record").schema(with_corrupt)
          .csv(path)).cache()
    good = df.filter(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    rejects = df.filter(F.col("_corrupt_record").isNotNull()).select("_corrupt_record")
    return good, rejects


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON files (one document or an outer array per file); nulls kept."""
    return spark.read.option("multiLine", True).schema(schema).json(path)


def with_source_file(df: DataFrame) -> DataFrame:
    """The file each row came from, as the stage path column of the raw tables."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def load_sml2010(spark: SparkSession, path: str, layout: str = "tab") -> DataFrame:
    """The 15-minute indoor monitor files in either published layout.

    ``tab``: tab-separated with an epoch-seconds column first. ``space``:
    whitespace-separated Date, Time and 22 measurements in the original order.
    Both give the raw table's columns."""
    names = ["temp_comedor_c", "temp_habitacion_c", "weather_temperature", "co2_comedor",
             "co2_habitacion", "humidity_comedor", "humidity_habitacion", "lighting_comedor",
             "lighting_habitacion", "rain", "sun_dusk", "wind", "sun_light_west",
             "sun_light_east", "sun_light_south", "sun_irradiance", "enthalpic_1",
             "enthalpic_2", "enthalpic_turbo", "temp_exterior", "humidity_exterior",
             "day_of_week"]
    lines = spark.read.text(path).withColumn("source_file", F.col("_metadata.file_path"))
    lines = lines.filter(~F.trim("value").startswith("#") & (F.trim("value") != ""))
    if layout == "tab":
        parts = F.split(F.trim("value"), "\t")
        cols = ["epoch_time", "temp_comedor_c", "temp_habitacion_c", "humidity_comedor",
                "humidity_habitacion", "co2_comedor", "co2_habitacion", "lighting_comedor",
                "lighting_habitacion", "temp_exterior", "humidity_exterior", "pressure"]
        return lines.select(*[F.trim(parts[i]).try_cast("double").alias(c)
                              for i, c in enumerate(cols)], "source_file")
    parts = F.split(F.trim("value"), r"\s+")
    ts = F.try_to_timestamp(F.concat_ws(" ", parts[0], parts[1]), F.lit("dd/MM/yyyy HH:mm"))
    fields = {n: F.trim(parts[i + 2]).try_cast("double") for i, n in enumerate(names)}
    return lines.select(
        F.unix_timestamp(ts).cast("double").alias("epoch_time"),
        *[fields[c].alias(c) for c in ("temp_comedor_c", "temp_habitacion_c",
                                       "humidity_comedor", "humidity_habitacion",
                                       "co2_comedor", "co2_habitacion", "lighting_comedor",
                                       "lighting_habitacion", "temp_exterior",
                                       "humidity_exterior")],
        F.lit(None).cast("double").alias("pressure"), "source_file")


def _schema(cols: list[tuple[str, str]]) -> StructType:
    from pyspark.sql.types import DoubleType, IntegerType, LongType

    types = {"string": StringType(), "double": DoubleType(), "int": IntegerType(),
             "long": LongType()}
    return StructType([StructField(n, types[t], True) for n, t in cols])


# Column layouts of the published station files, in file order.
AIR_QUALITY_EU_COLUMNS = [("time_str", "string"), ("co2_ppm", "double"), ("pm25", "double"),
                          ("pm10", "double"), ("temperature", "double"), ("humidity", "double"),
                          ("category_1", "string"), ("category_2", "string"),
                          ("status", "string")]
AIR_QUALITY_UCI_COLUMNS = [("date_str", "string"), ("time_str", "string"), ("co_gt", "double"),
                           ("pt08_s1_co", "double"), ("nmhc_gt", "double"), ("c6h6_gt", "double"),
                           ("pt08_s2_nmhc", "double"), ("nox_gt", "double"),
                           ("pt08_s3_nox", "double"), ("no2_gt", "double"),
                           ("pt08_s4_no2", "double"), ("pt08_s5_o3", "double"),
                           ("temperature", "double"), ("relative_humidity", "double"),
                           ("absolute_humidity", "double")]
BEIJING_COLUMNS = [("row_no", "long"), ("year", "int"), ("month", "int"), ("day", "int"),
                   ("hour", "int"), ("pm25", "double"), ("dewp", "double"), ("temp", "double"),
                   ("pres", "double"), ("cbwd", "string"), ("iws", "double"),
                   ("is_snow", "double"), ("ir_rain", "double")]
STEEL_COLUMNS = [("date_str", "string"), ("usage_kwh", "double"),
                 ("lagging_reactive_kvarh", "double"), ("leading_reactive_kvarh", "double"),
                 ("co2_tco2", "double"), ("lagging_power_factor", "double"),
                 ("leading_power_factor", "double"), ("nsm", "long"),
                 ("week_status", "string"), ("day_of_week", "string"), ("load_type", "string")]
INCIDENT_COLUMNS = [("incident_id", "long"), ("incident_date", "string"), ("country", "string"),
                    ("local_site", "string"), ("industry_sector", "string"),
                    ("accident_level", "string"), ("potential_level", "string"),
                    ("genre", "string"), ("employee_type", "string"),
                    ("critical_risk", "string"), ("description", "string")]


def _landed(df: DataFrame) -> DataFrame:
    return (with_source_file(df)
            .withColumn("ingestion_timestamp", F.current_timestamp().cast("timestamp_ntz")))


def load_air_quality(spark: SparkSession, path: str) -> DataFrame:
    """First station source (comma-separated) as the raw table, with its file."""
    return _landed(read_delimited(spark, path, _schema(AIR_QUALITY_EU_COLUMNS)))


def load_air_quality_uci(spark: SparkSession, path: str) -> DataFrame:
    """Hourly chemical sensors: semicolon-separated, decimal commas, -200 as missing."""
    return _landed(read_delimited(spark, path, _schema(AIR_QUALITY_UCI_COLUMNS), sep=";",
                                  null_tokens=SEMICOLON_NULLS, decimal_comma=True))


def load_beijing(spark: SparkSession, path: str) -> DataFrame:
    return _landed(read_delimited(spark, path, _schema(BEIJING_COLUMNS)))


def load_steel(spark: SparkSession, path: str) -> DataFrame:
    return _landed(read_delimited(spark, path, _schema(STEEL_COLUMNS)))


def load_incidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Incident log exported as CSV; descriptions may span lines inside quotes."""
    text_schema = StructType([StructField(n, StringType(), True) for n, _ in INCIDENT_COLUMNS])
    raw = (spark.read.option("header", True).option("multiLine", True).option("quote", '"')
           .option("escape", '"').schema(text_schema).csv(path))
    typed = raw.select(*[(F.col(n).try_cast("bigint") if t == "long" else F.col(n)).alias(n)
                         for n, t in INCIDENT_COLUMNS])
    return _landed(typed)
