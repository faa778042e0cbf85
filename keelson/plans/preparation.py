"""Cleaning and feature-preparation jobs over current passenger records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import clean_lower, clean_upper, known, nan_to_null, right_closed_code
from keelson.operators import columns
from keelson.operators.binning import AGE_EDGES, FARE_EDGES, quantile_bins, width_bins
from keelson.operators.folds import assign_folds as add_folds
from keelson.operators.impute import fill_missing, fit_random_fill, impute_group_median
from keelson.operators.records import RECORD_ORDER, upsert_latest
from keelson.operators.quantiles import exact_median
from keelson.operators.text import consolidate, extract_token, port_value, sex_code, title_code
from keelson.operators.text import port_code
from keelson.plans import features as recipe
from keelson.plans.common import (
    CONSOLIDATED_TITLE_EXPR,
    CURRENT_BOTH_CTE,
    CURRENT_MANIFEST_CTE,
    RAW_TITLE_EXPR,
    TITLE_CODE_EXPR,
    current_boarding_records,
    current_manifest_records,
    current_passenger_records,
)
from keelson.sources import tables
from keelson.sources.store import job_table_path, materialize, write_table

FEATURE_COLUMNS = ["pclass", "name", "sex", "age", "fare", "embarked"]


def current_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every manifest row into the current passenger table.

    The table is keyed by passenger_id and keeps the latest record; merging
    the same rows again leaves it unchanged.
    """
    path = job_table_path(spark, "current_manifest", root)
    return upsert_latest(spark, path, tables.manifest(spark, root), ["passenger_id"], RECORD_ORDER)


CURRENT_MANIFEST_SQL = f"WITH {CURRENT_MANIFEST_CTE} SELECT * FROM cur"


def current_boarding(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every boarding row into the current scoring table."""
    path = job_table_path(spark, "current_boarding", root)
    return upsert_latest(spark, path, tables.boarding(spark, root), ["passenger_id"], RECORD_ORDER)


CURRENT_BOARDING_SQL = """SELECT * FROM boarding
QUALIFY row_number() OVER (
  PARTITION BY passenger_id ORDER BY recorded_at DESC, source_file DESC, line_no DESC) = 1"""


def family_features(spark: SparkSession, root: str) -> DataFrame:
    """Family size and travelling-alone flag per current passenger."""
    both = current_passenger_records(spark, root, "sibsp", "parch")
    return columns.family_features(both).select("passenger_id", "labelled", "family_size", "is_alone")


FAMILY_FEATURES_SQL = f"""WITH {CURRENT_BOTH_CTE}
SELECT passenger_id, labelled, sibsp + parch + 1 AS family_size,
       CASE WHEN sibsp + parch + 1 = 1 THEN 1 ELSE 0 END AS is_alone
FROM pax"""


def missing_value_rows(spark: SparkSession, root: str) -> DataFrame:
    """One (passenger_id, column) row per missing feature value."""
    return columns.missing_rows(current_manifest_records(spark, root, *FEATURE_COLUMNS), FEATURE_COLUMNS, "passenger_id")


MISSING_VALUE_ROWS_SQL = f"""WITH {CURRENT_MANIFEST_CTE}
SELECT passenger_id, 'pclass' AS "column" FROM cur WHERE pclass IS NULL
UNION ALL SELECT passenger_id, 'name' FROM cur WHERE name IS NULL
UNION ALL SELECT passenger_id, 'sex' FROM cur WHERE sex IS NULL
UNION ALL SELECT passenger_id, 'age' FROM cur WHERE age IS NULL OR isnan(age)
UNION ALL SELECT passenger_id, 'fare' FROM cur WHERE fare IS NULL OR isnan(fare)
UNION ALL SELECT passenger_id, 'embarked' FROM cur WHERE embarked IS NULL"""


def zero_fare_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current labelled records whose fare is the zero placeholder."""
    return columns.sentinel_rows(current_manifest_records(spark, root, "fare", "pclass"), "fare", 0.0, ["passenger_id", "pclass"])


ZERO_FARE_ROWS_SQL = f"""WITH {CURRENT_MANIFEST_CTE}
SELECT passenger_id, pclass FROM cur WHERE fare = 0 AND NOT isnan(fare)"""


def preview_rows(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The n current labelled records with the smallest passenger_id."""
    return columns.preview(current_manifest_records(spark, root), n, "passenger_id")


PREVIEW_ROWS_SQL = f"""WITH {CURRENT_MANIFEST_CTE}
SELECT * FROM cur ORDER BY passenger_id LIMIT 3"""


def extract_titles(spark: SparkSession, root: str) -> DataFrame:
    """Raw honorific title per current passenger."""
    both = current_passenger_records(spark, root, "name")
    return both.select("passenger_id", extract_token("name").alias("title"))


EXTRACT_TITLES_SQL = f"""WITH {CURRENT_BOTH_CTE}
SELECT passenger_id, {RAW_TITLE_EXPR} AS title FROM pax"""


def title_codes(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated title and its integer code per current passenger."""
    both = current_passenger_records(spark, root, "name")
    return both.select(
        "passenger_id",
        consolidate(extract_token("name")).alias("title"),
        title_code("name").cast("int").alias("title_code"),
    )


TITLE_CODES_SQL = f"""WITH {CURRENT_BOTH_CTE}
SELECT passenger_id, {CONSOLIDATED_TITLE_EXPR} AS title,
       CAST(COALESCE({TITLE_CODE_EXPR}, 0) AS INTEGER) AS title_code
FROM pax"""


def encode_sex_port(spark: SparkSession, root: str) -> DataFrame:
    """Sex and port codes; a port outside S, Q, C fails the job."""
    both = current_passenger_records(spark, root, "sex", "embarked")
    return both.select(
        "passenger_id",
        sex_code("sex").cast("int").alias("sex_code"),
        port_code("embarked").cast("int").alias("embarked_code"),
    )


ENCODE_SEX_PORT_SQL = f"""WITH {CURRENT_BOTH_CTE}
SELECT passenger_id,
       CAST(CASE lower(trim(sex)) WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS INTEGER) AS sex_code,
       CAST(CASE COALESCE(upper(trim(embarked)), 'C') WHEN 'S' THEN 0 WHEN 'Q' THEN 1 WHEN 'C' THEN 2
            END AS INTEGER) AS embarked_code
FROM pax"""


def fixed_edge_codes(spark: SparkSession, root: str) -> DataFrame:
    """Fixed right-closed age and fare codes, without filling."""
    both = current_passenger_records(spark, root, "age", "fare")
    age = nan_to_null("age").cast("int")
    return both.select(
        "passenger_id",
        right_closed_code(age, AGE_EDGES).alias("age_code"),
        right_closed_code("fare", FARE_EDGES).alias("fare_code"),
    )


FIXED_EDGE_CODES_SQL = f"""WITH {CURRENT_BOTH_CTE},
v AS (
  SELECT passenger_id, CASE WHEN NOT isnan(age) THEN trunc(age) END AS a,
         CASE WHEN NOT isnan(fare) THEN fare END AS f FROM pax
)
SELECT passenger_id,
       CAST(CASE WHEN a <= 16 THEN 0 WHEN a <= 32 THEN 1 WHEN a <= 48 THEN 2 WHEN a <= 64 THEN 3
                 WHEN a > 64 THEN 4 END AS INTEGER) AS age_code,
       CAST(CASE WHEN f <= 7.925 THEN 0 WHEN f <= 14.5 THEN 1 WHEN f <= 31.275 THEN 2
                 WHEN f > 31.275 THEN 3 END AS INTEGER) AS fare_code
FROM v"""


def validate_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every rule broken by every stored manifest row, written as a table.

    Rows are checked as they are read. Exact repeats (same file and line) are
    reported once, so only violations are shuffled.
    """
    rows = tables.manifest(spark, root)
    sex = clean_lower("sex")
    port = clean_upper("embarked")
    rules = {
        "pclass_invalid": F.col("pclass").isNull() | ~F.col("pclass").isin(1, 2, 3),
        "sex_invalid": sex.isNull() | ~sex.isin("female", "male"),
        "age_invalid": known("age") & (F.col("age") < 0),
        "fare_invalid": known("fare") & (F.col("fare") < 0),
        "embarked_invalid": F.col("embarked").isNotNull() & ~port.isin("S", "Q", "C"),
        "survived_invalid": F.col("survived").isNull() | ~F.col("survived").isin(0, 1),
    }
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    violations = rows.select(
        "source_file", "line_no", "passenger_id", F.explode(broken).alias("rule")
    ).filter(F.col("rule").isNotNull())
    violations = violations.dropDuplicates(["source_file", "line_no", "rule"])
    return write_table(spark, violations, job_table_path(spark, "validate_manifest", root))


VALIDATE_MANIFEST_SQL = """WITH r AS (
  SELECT * FROM manifest
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY recorded_at DESC) = 1
)
SELECT source_file, line_no, passenger_id, 'pclass_invalid' AS rule FROM r
  WHERE pclass IS NULL OR pclass NOT IN (1, 2, 3)
UNION ALL SELECT source_file, line_no, passenger_id, 'sex_invalid' FROM r
  WHERE sex IS NULL OR lower(trim(sex)) NOT IN ('female', 'male')
UNION ALL SELECT source_file, line_no, passenger_id, 'age_invalid' FROM r
  WHERE age IS NOT NULL AND NOT isnan(age) AND age < 0
UNION ALL SELECT source_file, line_no, passenger_id, 'fare_invalid' FROM r
  WHERE fare IS NOT NULL AND NOT isnan(fare) AND fare < 0
UNION ALL SELECT source_file, line_no, passenger_id, 'embarked_invalid' FROM r
  WHERE embarked IS NOT NULL AND upper(trim(embarked)) NOT IN ('S', 'Q', 'C')
UNION ALL SELECT source_file, line_no, passenger_id, 'survived_invalid' FROM r
  WHERE survived IS NULL OR survived NOT IN (0, 1)"""


def impute_fare_median(spark: SparkSession, root: str) -> DataFrame:
    """Fares with missing values filled by the training median fare."""
    both = materialize(current_passenger_records(spark, root, "fare"))
    med = exact_median(both.filter("labelled"), "fare")
    fare = fill_missing("fare", med) if med is not None else nan_to_null("fare")
    return both.select("passenger_id", "labelled", fare.alias("fare"))


IMPUTE_FARE_MEDIAN_SQL = f"""WITH {CURRENT_BOTH_CTE},
med AS (SELECT median(fare) AS m FROM cur WHERE fare IS NOT NULL AND NOT isnan(fare))
SELECT passenger_id, labelled,
       CASE WHEN fare IS NOT NULL AND NOT isnan(fare) THEN fare ELSE m END AS fare
FROM pax, med"""


def impute_embarked(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned port, with a missing one filled by C."""
    both = current_passenger_records(spark, root, "embarked")
    return both.select("passenger_id", port_value("embarked").alias("embarked"))


IMPUTE_EMBARKED_SQL = f"""WITH {CURRENT_BOTH_CTE}
SELECT passenger_id, COALESCE(upper(trim(embarked)), 'C') AS embarked FROM pax"""


def impute_age_random(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Truncated ages, missing ones drawn from each table's own spread."""
    train = materialize(current_manifest_records(spark, root, "age"))
    score = materialize(current_boarding_records(spark, root, "age"))
    out = []
    for df, labelled in ((train, True), (score, False)):
        fill = fit_random_fill(df, "age")
        age = F.when(known("age"), F.col("age").cast("int")).otherwise(fill.draw("passenger_id", seed))
        out.append(df.select("passenger_id", F.lit(labelled).alias("labelled"), age.alias("age")))
    return out[0].unionByName(out[1])


def _random_age_sql(cte: str, table: str, labelled: str) -> str:
    return f"""SELECT passenger_id, {labelled} AS labelled,
       CASE WHEN age IS NOT NULL AND NOT isnan(age) THEN CAST(trunc(age) AS INTEGER)
            WHEN s IS NULL OR hi <= lo THEN CAST(trunc(m) AS INTEGER)
            ELSE CAST(lo + (('0x' || substr(md5('0:' || passenger_id::VARCHAR), 1, 8))::BIGINT
                 % (hi - lo)) AS INTEGER) END AS age
FROM {table}, (
  SELECT m, s, CAST(trunc(m - s) AS BIGINT) AS lo, CAST(trunc(m + s) AS BIGINT) AS hi
  FROM (SELECT avg(age) FILTER (WHERE NOT isnan(age)) AS m,
               stddev_samp(age) FILTER (WHERE NOT isnan(age)) AS s FROM {table})
)"""


IMPUTE_AGE_RANDOM_SQL = (
    f"WITH {CURRENT_BOTH_CTE}\n"
    + _random_age_sql("", "cur", "true")
    + "\nUNION ALL\n"
    + _random_age_sql("", "curb", "false")
)


def impute_age_regression(spark: SparkSession, root: str) -> DataFrame:
    """Missing ages filled by the least-squares plane of known training ages over fare and parch.

    The fit needs means and covariances only, so one aggregation gives it.
    """
    both = materialize(current_passenger_records(spark, root, "age", "fare", "parch"))
    median = exact_median(both.filter("labelled"), "fare")
    fare = F.coalesce(nan_to_null("fare"), F.lit(median).cast("double"))
    rows = both.select("passenger_id", "labelled", nan_to_null("age").alias("age"), fare.alias("fare"), "parch")
    covariances = [F.covar_pop(a, b).alias(a + b) for a, b in (("fare", "fare"), ("parch", "parch"), ("fare", "parch"), ("fare", "age"), ("parch", "age"))]
    s = rows.filter("labelled and age is not null").agg(*covariances, *[F.avg(c).alias(c) for c in ("age", "fare", "parch")]).first()
    spread = (s["farefare"] or 0.0) * (s["parchparch"] or 0.0)
    det = spread - (s["fareparch"] or 0.0) ** 2
    if det <= 1e-12 * spread:
        raise ValueError("known ages do not determine a plane over fare and parch")
    by_fare = (s["fareage"] * s["parchparch"] - s["parchage"] * s["fareparch"]) / det
    by_parch = (s["parchage"] * s["farefare"] - s["fareage"] * s["fareparch"]) / det
    base = s["age"] - by_fare * s["fare"] - by_parch * s["parch"]
    plane = F.lit(base) + F.lit(by_fare) * F.col("fare") + F.lit(by_parch) * F.col("parch")
    return rows.select("passenger_id", "labelled", F.coalesce("age", plane).alias("age"), F.isnull("age").alias("filled"))


IMPUTE_AGE_REGRESSION_SQL = f"""WITH {CURRENT_BOTH_CTE},
v AS (
  SELECT passenger_id, labelled, CASE WHEN NOT isnan(age) THEN age END AS age, parch::DOUBLE AS p,
         COALESCE(CASE WHEN NOT isnan(fare) THEN fare END,
                  (SELECT median(fare) FROM cur WHERE NOT isnan(fare))) AS f FROM pax
),
s AS (
  SELECT var_pop(f) AS ff, var_pop(p) AS pp, covar_pop(f, p) AS fp, covar_pop(f, age) AS fa, covar_pop(p, age) AS pa,
         avg(age) AS ma, avg(f) AS mf, avg(p) AS mp FROM v WHERE labelled AND age IS NOT NULL
),
c AS (SELECT (fa * pp - pa * fp) / (ff * pp - fp * fp) AS b, (pa * ff - fa * fp) / (ff * pp - fp * fp) AS c, * FROM s)
SELECT passenger_id, labelled, COALESCE(age, ma + b * (f - mf) + c * (p - mp)) AS age, age IS NULL AS filled
FROM v, c"""


def impute_fare_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Missing and zero fares replaced by the class median of valid training fares."""
    both = materialize(current_passenger_records(spark, root, "pclass", "fare"))
    filled = impute_group_median(both.filter("labelled"), both, "fare", ["pclass"], sentinel=0.0)
    return filled.select("passenger_id", "labelled", "fare")


IMPUTE_FARE_BY_CLASS_SQL = f"""WITH {CURRENT_BOTH_CTE},
med AS (
  SELECT pclass, median(fare) AS m FROM cur
  WHERE pclass IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare) AND fare <> 0 GROUP BY pclass
)
SELECT passenger_id, labelled,
       CASE WHEN (fare IS NULL OR isnan(fare) OR fare = 0) AND med.m IS NOT NULL THEN med.m
            WHEN isnan(fare) THEN NULL ELSE fare END AS fare
FROM pax LEFT JOIN med USING (pclass)"""


def imputation_parameters(spark: SparkSession, root: str) -> DataFrame:
    """The fill statistics of feature preparation, stored as a parameter table.

    Scoring runs read this table instead of refitting on training rows.
    """
    train = materialize(current_manifest_records(spark, root, "age", "fare"))
    score = materialize(current_boarding_records(spark, root, "age"))
    rows = [("fare_median", exact_median(train, "fare"))]
    for name, df in (("manifest", train), ("boarding", score)):
        fill = fit_random_fill(df, "age")
        rows += [
            (f"age_mean_{name}", fill.mean),
            (f"age_sd_{name}", fill.sd),
            (f"age_lo_{name}", None if fill.lo is None else float(fill.lo)),
            (f"age_hi_{name}", None if fill.hi is None else float(fill.hi)),
            (f"age_missing_{name}", float(fill.missing)),
        ]
    params = spark.createDataFrame(rows, "statistic string, value double")
    return write_table(spark, params, job_table_path(spark, "imputation_parameters", root))


def _age_parameter_sql(table: str, name: str) -> str:
    return f"""SELECT 'age_mean_{name}' AS statistic, m AS value FROM s_{table}
UNION ALL SELECT 'age_sd_{name}', s FROM s_{table}
UNION ALL SELECT 'age_lo_{name}', trunc(m - s) FROM s_{table}
UNION ALL SELECT 'age_hi_{name}', trunc(m + s) FROM s_{table}
UNION ALL SELECT 'age_missing_{name}', miss FROM s_{table}"""


IMPUTATION_PARAMETERS_SQL = f"""WITH {CURRENT_BOTH_CTE},
s_cur AS (SELECT avg(age) FILTER (WHERE NOT isnan(age)) AS m,
                 stddev_samp(age) FILTER (WHERE NOT isnan(age)) AS s,
                 CAST(count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS DOUBLE) AS miss FROM cur),
s_curb AS (SELECT avg(age) FILTER (WHERE NOT isnan(age)) AS m,
                  stddev_samp(age) FILTER (WHERE NOT isnan(age)) AS s,
                  CAST(count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS DOUBLE) AS miss FROM curb)
SELECT 'fare_median' AS statistic, median(fare) AS value FROM cur
  WHERE fare IS NOT NULL AND NOT isnan(fare)
UNION ALL {_age_parameter_sql("cur", "manifest")}
UNION ALL {_age_parameter_sql("curb", "boarding")}"""


def fare_quartile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Equal-frequency fare bin per current labelled record."""
    cur = materialize(current_manifest_records(spark, root, "fare"))
    bins = quantile_bins(cur, "fare", 4)
    return cur.select("passenger_id", bins.code("fare").alias("bin"))


FARE_QUARTILE_BINS_SQL = f"""WITH {CURRENT_MANIFEST_CTE},
e AS (SELECT quantile_cont(fare, [0, 0.25, 0.5, 0.75, 1]) AS q FROM cur
      WHERE fare IS NOT NULL AND NOT isnan(fare))
SELECT passenger_id,
       CAST(CASE WHEN fare IS NULL OR isnan(fare) THEN NULL WHEN fare <= q[2] THEN 0
                 WHEN fare <= q[3] THEN 1 WHEN fare <= q[4] THEN 2 ELSE 3 END AS INTEGER) AS bin
FROM cur, e"""


def age_width_bins(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width band of the known age per current labelled record."""
    cur = materialize(current_manifest_records(spark, root, "age"))
    bins = width_bins(cur, "age", 5)
    return cur.select("passenger_id", bins.code("age").alias("band"))


AGE_WIDTH_BINS_SQL = f"""WITH {CURRENT_MANIFEST_CTE},
mm AS (SELECT min(age) AS lo, max(age) AS hi FROM cur WHERE age IS NOT NULL AND NOT isnan(age)),
e AS (SELECT CASE WHEN hi > lo THEN
               [lo + (hi - lo) / 5, lo + 2 * ((hi - lo) / 5), lo + 3 * ((hi - lo) / 5),
                lo + 4 * ((hi - lo) / 5)]
             ELSE NULL END AS x FROM mm)
SELECT passenger_id,
       CAST(CASE WHEN age IS NULL OR isnan(age) THEN NULL WHEN age <= x[1] THEN 0
                 WHEN age <= x[2] THEN 1 WHEN age <= x[3] THEN 2 WHEN age <= x[4] THEN 3 ELSE 4 END
            AS INTEGER) AS band
FROM cur, e"""


def approx_fare_quartile_edges(spark: SparkSession, root: str, rank_error: float = 0.01) -> DataFrame:
    """Fare quartile edges within a rank error, in bounded memory.

    The sketch is built with a ten times tighter error than promised.
    """
    cur = current_manifest_records(spark, root, "fare")
    probs = [0.25, 0.5, 0.75]
    accuracy = int(round(10.0 / rank_error))
    q = F.percentile_approx(nan_to_null("fare"), probs, accuracy)
    return cur.agg(q.alias("q")).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"), F.col("q").alias("value"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.value").alias("value"))


def approx_column_medians(spark: SparkSession, root: str, rank_error: float = 0.01) -> DataFrame:
    """Approximate medians of age and fare for each passenger table."""
    accuracy = int(round(10.0 / rank_error))
    parts = []
    for name, df in (
        ("manifest", current_manifest_records(spark, root, "age", "fare")),
        ("boarding", current_boarding_records(spark, root, "age", "fare")),
    ):
        parts.append(
            df.agg(
                *[F.percentile_approx(nan_to_null(c), 0.5, accuracy).alias(c) for c in ("age", "fare")]
            ).select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column"), F.col(c).alias("median"))
                            for c in ("age", "fare")
                        ]
                    )
                ).alias("s")
            ).select("s.*")
        )
    return parts[0].unionByName(parts[1])


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """The seven integer codes per current passenger, written as a table."""
    train = materialize(current_manifest_records(spark, root, *recipe.TRAIN_COLUMNS))
    score = materialize(current_boarding_records(spark, root, *recipe.SCORE_COLUMNS))
    prepared, _ = recipe.prepare_features(train, score)
    return write_table(spark, prepared, job_table_path(spark, "prepare_features", root))


PREPARED_CODES_EXPR = f"""
  CAST(pclass AS INTEGER) AS pclass,
  CAST(CASE lower(trim(sex)) WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS INTEGER) AS sex,
  CAST(CASE WHEN a <= 16 THEN 0 WHEN a <= 32 THEN 1 WHEN a <= 48 THEN 2 WHEN a <= 64 THEN 3
            ELSE 4 END AS INTEGER) AS age,
  CAST(CASE WHEN f <= 7.925 THEN 0 WHEN f <= 14.5 THEN 1 WHEN f <= 31.275 THEN 2 WHEN f > 31.275 THEN 3
       END AS INTEGER) AS fare,
  CAST(CASE COALESCE(upper(trim(embarked)), 'C') WHEN 'S' THEN 0 WHEN 'Q' THEN 1 WHEN 'C' THEN 2 END
       AS INTEGER) AS embarked,
  CASE WHEN sibsp + parch = 0 THEN 1 ELSE 0 END AS is_alone,
  CAST({TITLE_CODE_EXPR} AS INTEGER) AS title"""


def _prepared_sql(table: str, labelled: str, survived: str) -> str:
    return f"""SELECT passenger_id, {labelled} AS labelled, {survived} AS survived, {PREPARED_CODES_EXPR}
FROM (
  SELECT t.*,
    CASE WHEN age IS NOT NULL AND NOT isnan(age) THEN trunc(age)
         WHEN s IS NULL OR hi <= lo THEN trunc(m)
         ELSE lo + (('0x' || substr(md5('0:' || passenger_id::VARCHAR), 1, 8))::BIGINT % (hi - lo))
    END AS a,
    CASE WHEN fare IS NOT NULL AND NOT isnan(fare) THEN fare ELSE fm END AS f
  FROM {table} t, fmed, (
    SELECT m, s, CAST(trunc(m - s) AS BIGINT) AS lo, CAST(trunc(m + s) AS BIGINT) AS hi
    FROM (SELECT avg(age) FILTER (WHERE NOT isnan(age)) AS m,
                 stddev_samp(age) FILTER (WHERE NOT isnan(age)) AS s FROM {table})
  )
)"""


PREPARE_FEATURES_SQL = (
    f"WITH {CURRENT_BOTH_CTE},\n"
    "fmed AS (SELECT median(fare) AS fm FROM cur WHERE fare IS NOT NULL AND NOT isnan(fare))\n"
    + _prepared_sql("cur", "true", "survived")
    + "\nUNION ALL\n"
    + _prepared_sql("curb", "false", "CAST(NULL AS INTEGER)")
)


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The seven codes as one array per passenger, with the label apart."""
    train = materialize(current_manifest_records(spark, root, *recipe.TRAIN_COLUMNS))
    score = materialize(current_boarding_records(spark, root, *recipe.SCORE_COLUMNS))
    prepared, _ = recipe.prepare_features(train, score)
    return recipe.complete_rows(prepared).select(
        "passenger_id",
        F.array(*[F.col(c) for c in recipe.FEATURES]).alias("features"),
        F.col("survived").cast("double").alias("label"),
    )


FEATURE_VECTORS_SQL = f"""WITH p AS ({PREPARE_FEATURES_SQL})
SELECT passenger_id, [pclass, sex, age, fare, embarked, is_alone, title] AS features,
       CAST(survived AS DOUBLE) AS label
FROM p
WHERE pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND fare IS NOT NULL
  AND embarked IS NOT NULL"""


def assign_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Fold 0..k-1 per current labelled record, contiguous in key order."""
    cur = materialize(current_manifest_records(spark, root, "passenger_id"))
    return add_folds(cur, "passenger_id", k)


_FOLD_CTE = f"""{CURRENT_MANIFEST_CTE},
pos AS (SELECT passenger_id, survived, row_number() OVER (ORDER BY passenger_id) - 1 AS p,
               count(*) OVER () AS n FROM cur),
f AS (SELECT passenger_id, survived,
             CAST(CASE WHEN p < (n % 5) * (n // 5 + 1) THEN p // (n // 5 + 1)
                       ELSE (n % 5) + (p - (n % 5) * (n // 5 + 1)) // greatest(n // 5, 1) END
                  AS INTEGER) AS fold
      FROM pos)"""

ASSIGN_FOLDS_SQL = f"WITH {_FOLD_CTE} SELECT passenger_id, fold FROM f"


def fold_sizes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Size, key range and positives of each of the k folds."""
    cur = materialize(current_manifest_records(spark, root, "survived"))
    folded = add_folds(cur, "passenger_id", k)
    stats = folded.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("passenger_id").alias("first_passenger_id"),
        F.max("passenger_id").alias("last_passenger_id"),
        F.count_if(F.col("survived") == 1).alias("positives"),
    )
    all_folds = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    return all_folds.join(stats, "fold", "left").select(
        "fold",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "first_passenger_id",
        "last_passenger_id",
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
    )


FOLD_SIZES_SQL = f"""WITH {_FOLD_CTE}
SELECT CAST(t.fold AS INTEGER) AS fold, count(f.passenger_id) AS rows,
       min(f.passenger_id) AS first_passenger_id, max(f.passenger_id) AS last_passenger_id,
       count(*) FILTER (WHERE f.survived = 1) AS positives
FROM range(5) t(fold) LEFT JOIN f ON f.fold = t.fold
GROUP BY t.fold"""
