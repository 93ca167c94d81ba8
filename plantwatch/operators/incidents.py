"""Safety incident log: loading, pattern analytics and text analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.functions.parsing import parse_first
from plantwatch.operators.clean import first_per_key

INCIDENT_DATE_LAYOUTS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy"]

LOADED_COLUMNS = ["incident_id", "incident_ts", "date_ok", "country", "local_site",
                  "industry_sector", "accident_level", "potential_level", "genre",
                  "employee_type", "critical_risk", "description"]

_TIE = ["incident_date", "country", "local_site", "industry_sector", "accident_level",
        "potential_level", "genre", "employee_type", "critical_risk", "description"]


def load_incidents(incidents: DataFrame) -> DataFrame:
    """One row per incident id (earliest load), parsed date, trimmed description."""
    order = [F.col("ingestion_timestamp").asc(), F.col("source_file").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in _TIE]
    first = first_per_key(incidents, ["incident_id"], order)
    ts = parse_first(F.trim(F.col("incident_date")), INCIDENT_DATE_LAYOUTS)
    return (first.withColumn("incident_ts", ts)
            .withColumn("date_ok", F.col("incident_ts").isNotNull())
            .withColumn("description", F.regexp_replace("description", r"[ \r\n]+$", ""))
            .select(*LOADED_COLUMNS))


def incident_analytics(loaded: DataFrame) -> DataFrame:
    """Counts, sites, potential levels and employee-type breakdown per pattern.

    Two-level aggregate: per (pattern, employee type) first, so the map is
    built from one entry per type and every level combines map-side.
    """
    keys = ["country", "industry_sector", "accident_level", "critical_risk"]
    emp = F.when(F.col("employee_type").isNull() | (F.col("employee_type") == "Unknown"),
                 F.lit("Unknown")).otherwise(F.col("employee_type"))
    level1 = (loaded.withColumn("_emp", emp).groupBy(*keys, "_emp")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.collect_set("local_site").alias("_sites"),
                   F.collect_set("potential_level").alias("_levels")))
    return (level1.groupBy(*keys)
            .agg(F.sum("_n").cast("bigint").alias("incident_count"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("_sites"))))
                  .cast("bigint").alias("affected_sites"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_list("_levels"))))
                  .alias("potential_levels"),
                 F.map_from_entries(F.collect_list(F.struct("_emp", "_n")))
                  .alias("employee_type_counts")))


def incident_text_filters(loaded: DataFrame, min_len: int) -> DataFrame:
    """Incidents whose trimmed description has more than ``min_len`` characters."""
    n = F.char_length("description")
    return (loaded.filter(F.col("description").isNotNull() & (n > min_len))
            .select("incident_id", "incident_ts", "country", "critical_risk", "description",
                    n.cast("int").alias("desc_length")))


def tokens(col: str = "description") -> F.Column:
    """Lower-case word tokens of a text column."""
    return F.filter(F.split(F.lower(F.col(col)), r"[^\p{L}]+"), lambda t: F.length(t) > 0)


# Hazard classes in tie-break order, with indicative terms of each (own lexicon).
HAZARD_TERMS = {
    "Chemical Hazard": ["chemical", "acid", "solvent", "leak", "splash", "fumes", "spill",
                        "toxic", "corrosive", "gas", "vapour", "vapor", "valve"],
    "Mechanical Hazard": ["forklift", "pallet", "rack", "cutting", "press", "struck", "crushed",
                          "guard", "machine", "metal", "sheet", "mould", "conveyor", "blade"],
    "Electrical Hazard": ["electrical", "cable", "wire", "shock", "voltage", "panel", "lockout",
                          "isolated", "energized", "circuit", "live"],
    "Ergonomic Hazard": ["lifting", "strain", "reached", "adjusting", "posture", "forearm",
                         "repetitive", "back", "twisted", "awkward", "hand"],
    "Environmental Hazard": ["hot", "heat", "slipped", "wet", "floor", "ducting", "noise",
                             "dust", "ventilation", "ice", "weather"],
    "Procedural Failure": ["not", "informed", "supervisor", "inspection", "procedure", "permit",
                           "assistant", "maintenance", "before", "without", "reversed"],
}


def _terms_frame(spark: SparkSession) -> DataFrame:
    rows = [(term, cls, i) for i, (cls, terms) in enumerate(HAZARD_TERMS.items())
            for term in terms]
    return spark.createDataFrame(rows, "term string, hazard_class string, class_order int")


def classify_incidents(loaded: DataFrame, min_len: int = 0) -> DataFrame:
    """One of six hazard classes per described incident, by keyword counts.

    Tokens are joined to a fixed term table (a literal of a few dozen rows,
    so broadcasting it is bounded); the class with most hits wins, ties by
    class order; descriptions without any hit are 'Procedural Failure'.
    """
    spark = loaded.sparkSession
    described = incident_text_filters(loaded, min_len)
    words = described.select("incident_id", F.explode(tokens()).alias("term"))
    hits = (words.join(F.broadcast(_terms_frame(spark)), "term")
            .groupBy("incident_id", "hazard_class", "class_order")
            .agg(F.count(F.lit(1)).alias("hits")))
    w = Window.partitionBy("incident_id").orderBy(F.col("hits").desc(), F.col("class_order"))
    best = (hits.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("incident_id", "hazard_class", "hits"))
    return (described.select("incident_id", "incident_ts", "country", "description")
            .join(best, "incident_id", "left")
            .select("incident_id", "incident_ts", "country",
                    F.coalesce("hazard_class", F.lit("Procedural Failure")).alias("hazard_class"),
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("matched_terms")))


# Sentiment lexicon of incident vocabulary: word -> score in -1..1 (own lexicon).
SENTIMENT_LEXICON = {
    "injured": -0.8, "injury": -0.8, "fracture": -0.9, "burn": -0.7, "burned": -0.7,
    "struck": -0.6, "crushed": -0.9, "fell": -0.6, "slipped": -0.5, "torn": -0.5,
    "cut": -0.5, "cutting": -0.3, "leak": -0.4, "splash": -0.4, "hot": -0.2, "pain": -0.7,
    "damaged": -0.5, "failure": -0.6, "not": -0.2, "without": -0.3, "reversed": -0.2,
    "safe": 0.6, "safely": 0.6, "aid": 0.3, "informed": 0.2, "inspection": 0.2,
    "applied": 0.1, "isolated": 0.2, "guard": 0.2, "glove": 0.2, "lockout": 0.3,
    "recovered": 0.7, "minor": 0.3, "resolved": 0.6, "protected": 0.5,
}


def incident_sentiment(loaded: DataFrame) -> DataFrame:
    """Mean lexicon score of a description's words, 0 when no word is known."""
    spark = loaded.sparkSession
    lex = spark.createDataFrame(list(SENTIMENT_LEXICON.items()), "term string, score double")
    described = loaded.filter(F.col("description").isNotNull())
    words = described.select("incident_id", F.explode(tokens()).alias("term"))
    scored = (words.join(F.broadcast(lex), "term").groupBy("incident_id")
              .agg(F.avg("score").alias("_s"), F.count(F.lit(1)).alias("matched_terms")))
    return (described.select("incident_id", "incident_ts", "country", "accident_level")
            .join(scored, "incident_id", "left")
            .select("incident_id", "incident_ts", "country", "accident_level",
                    F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce("_s", F.lit(0.0))))
                     .alias("sentiment_score"),
                    F.coalesce("matched_terms", F.lit(0)).cast("bigint").alias("matched_terms")))


def incident_summary(loaded: DataFrame, min_len: int = 50, k: int = 2) -> DataFrame:
    """Extractive summary: the ``k`` sentences with the highest mean term weight.

    Term weight is the inverse document frequency over all described
    incidents, ``log(N + 1) - log(df + 1)``. The corpus size N shifts every
    sentence's mean weight by the same constant, so ranking uses
    ``-log(df + 1)`` and needs only the per-term aggregate. The chosen
    sentences keep their original order.
    """
    described = incident_text_filters(loaded, min_len)
    sentences = described.select(
        "incident_id",
        F.posexplode(F.split(F.col("description"), r"(?<=[.!?])\s+")).alias("pos", "sentence"))
    sentences = sentences.filter(F.length(F.trim("sentence")) > 0)
    words = sentences.select("incident_id", "pos", F.explode(tokens("sentence")).alias("term"))
    df_terms = (words.select("incident_id", "term").distinct()
                .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    idf = df_terms.select("term", (-F.log(F.col("df") + 1)).alias("idf"))
    sent_scores = (words.join(idf, "term").groupBy("incident_id", "pos")
                   .agg(F.avg("idf").alias("weight")))
    w = Window.partitionBy("incident_id").orderBy(F.col("weight").desc(), F.col("pos"))
    chosen = (sentences.join(sent_scores, ["incident_id", "pos"], "left")
              .withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k))
    summary = (chosen.groupBy("incident_id")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "sentence"))),
                                             lambda x: x["sentence"]), " ").alias("summary"),
                    F.count(F.lit(1)).alias("sentences_kept")))
    return (described.select("incident_id", "incident_ts", "country", "desc_length")
            .join(summary, "incident_id", "left"))
