"""Exploratory reports over current labelled records.

Each job reads ``<root>/manifest.parquet`` (and the other passenger tables
where named), reduces it to current records and runs one aggregation.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import clean_lower, clean_upper, known, nan_to_null, title_token
from keelson.operators import profile
from keelson.operators.binning import quantile_bins, width_bins
from keelson.operators.impute import RandomFill, fill_missing, impute_median, impute_random
from keelson.operators.records import current_records
from keelson.operators.quantiles import exact_median
from keelson.operators.text import consolidate, sex_code
from keelson.plans.common import (
    CONSOLIDATED_TITLE_EXPR,
    CURRENT_BOTH_CTE,
    CURRENT_MANIFEST_CTE,
    RAW_TITLE_EXPR,
    TITLE_CODE_EXPR,
    current_boarding_records,
    current_manifest_records,
)
from keelson.plans.features import FEATURES, SCORE_COLUMNS, TRAIN_COLUMNS, Preparation, prepare_score, prepare_train
from keelson.sources import tables
from keelson.sources.store import job_table_path, materialize, write_table


def survival_rate_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Rows and survival rate per ticket class (NULL class left out)."""
    cur = current_manifest_records(spark, root, "pclass", "survived")
    return profile.target_rate(cur, "pclass", "survived")


SURVIVAL_RATE_BY_CLASS_SQL = f"""WITH {CURRENT_MANIFEST_CTE}
SELECT pclass, count(*) AS rows, avg(survived) AS rate
FROM cur WHERE pclass IS NOT NULL GROUP BY pclass"""


def survival_rate_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Rows and survival rate per consolidated title (NULL names left out)."""
    cur = current_manifest_records(spark, root, "name", "survived").filter(F.col("name").isNotNull())
    return profile.target_rate(cur, consolidate(title_token("name")), "survived", "title")


SURVIVAL_RATE_BY_TITLE_SQL = f"""WITH {CURRENT_MANIFEST_CTE}
SELECT {CONSOLIDATED_TITLE_EXPR} AS title, count(*) AS rows, avg(survived) AS rate
FROM cur WHERE name IS NOT NULL GROUP BY 1"""


def title_survival_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Counts of survived 0 and 1 per raw title (NULL names left out)."""
    cur = current_manifest_records(spark, root, "name", "survived").filter(F.col("name").isNotNull())
    return profile.crosstab(
        cur.withColumn("title", title_token("name")),
        "title",
        "survived",
        {"not_survived": 0, "survived": 1},
    )


TITLE_SURVIVAL_CROSSTAB_SQL = f"""WITH {CURRENT_MANIFEST_CTE}
SELECT {RAW_TITLE_EXPR} AS title,
       count(*) FILTER (WHERE survived = 0) AS not_survived,
       count(*) FILTER (WHERE survived = 1) AS survived
FROM cur WHERE name IS NOT NULL GROUP BY 1"""


def passenger_attributes() -> dict[str, Column]:
    """The six attributes of the survival report, by name."""
    sex = clean_lower("sex")
    family = F.col("sibsp") + F.col("parch") + 1
    return {
        "pclass": F.col("pclass"),
        "sex": F.when(sex.isin("female", "male"), sex),
        "sibsp": F.col("sibsp"),
        "parch": F.col("parch"),
        "family_size": family,
        "is_alone": F.when(family == 1, 1).otherwise(0),
    }


def survival_report(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate and rows per value of six attributes, as one long table.

    Written as a table of the job; one scan and one aggregation for all
    attributes.
    """
    cur = current_manifest_records(spark, root, "pclass", "sex", "sibsp", "parch", "survived")
    report = profile.target_rate_long(cur, passenger_attributes(), "survived")
    return write_table(spark, report, job_table_path(spark, "survival_report", root))


SURVIVAL_REPORT_SQL = f"""WITH {CURRENT_MANIFEST_CTE},
pairs AS (
  SELECT 'pclass' AS attribute, CAST(pclass AS VARCHAR) AS value, survived FROM cur
  UNION ALL SELECT 'sex', CASE WHEN lower(trim(sex)) IN ('female', 'male') THEN lower(trim(sex)) END,
    survived FROM cur
  UNION ALL SELECT 'sibsp', CAST(sibsp AS VARCHAR), survived FROM cur
  UNION ALL SELECT 'parch', CAST(parch AS VARCHAR), survived FROM cur
  UNION ALL SELECT 'family_size', CAST(sibsp + parch + 1 AS VARCHAR), survived FROM cur
  UNION ALL SELECT 'is_alone', CASE WHEN sibsp + parch + 1 = 1 THEN '1' ELSE '0' END, survived
    FROM cur
)
SELECT attribute, value, count(*) AS rows, avg(survived) AS rate
FROM pairs WHERE value IS NOT NULL GROUP BY attribute, value"""


def survival_rate_by_fare_quartile(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate per equal-frequency fare bin, with the bin edges."""
    cur = materialize(current_manifest_records(spark, root, "fare", "survived"))
    bins = quantile_bins(cur, "fare", 4)
    return profile.target_rate_by_bin(spark, cur, "fare", "survived", bins)


SURVIVAL_RATE_BY_FARE_QUARTILE_SQL = f"""WITH {CURRENT_MANIFEST_CTE},
k AS (SELECT fare, survived FROM cur WHERE fare IS NOT NULL AND NOT isnan(fare)),
e AS (SELECT quantile_cont(fare, [0, 0.25, 0.5, 0.75, 1]) AS q FROM k),
bins AS (
  SELECT b AS bin, q[b + 1] AS lower, q[b + 2] AS upper FROM e, range(4) t(b)
),
coded AS (
  SELECT CASE WHEN fare <= q[2] THEN 0 WHEN fare <= q[3] THEN 1 WHEN fare <= q[4] THEN 2 ELSE 3 END
         AS bin, survived
  FROM k, e
)
SELECT CAST(bins.bin AS INTEGER) AS bin, lower, upper, count(coded.bin) AS rows,
       avg(coded.survived) AS rate
FROM bins LEFT JOIN coded ON bins.bin = coded.bin
GROUP BY bins.bin, lower, upper"""


def _filled_fares(cur: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Missing fares replaced by the median of the known fares of ``cur``."""
    return impute_median(cur, cur if of is None else of, "fare")


FILLED_CTE = """med AS (SELECT median(fare) AS m FROM cur WHERE fare IS NOT NULL AND NOT isnan(fare)),
k AS (SELECT CASE WHEN fare IS NOT NULL AND NOT isnan(fare) THEN fare ELSE m END AS fare, survived FROM cur, med)"""


def survival_rate_by_filled_fare_quartile(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate per equal-frequency fare bin once missing fares have the median."""
    cur = materialize(current_manifest_records(spark, root, "fare", "survived"))
    filled = _filled_fares(cur)
    return profile.target_rate_by_bin(spark, filled, "fare", "survived", quantile_bins(filled, "fare", 4))


SURVIVAL_RATE_BY_FILLED_FARE_QUARTILE_SQL = SURVIVAL_RATE_BY_FARE_QUARTILE_SQL.replace(
    "k AS (SELECT fare, survived FROM cur WHERE fare IS NOT NULL AND NOT isnan(fare))", FILLED_CTE
)


def mean_fare_by_survival(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare of survivors and of the others, missing fares at the median."""
    cur = materialize(current_manifest_records(spark, root, "fare", "survived"))
    return _filled_fares(cur).groupBy("survived").agg(F.count(F.lit(1)).alias("rows"), F.avg("fare").alias("mean_fare"))


MEAN_FARE_BY_SURVIVAL_SQL = f"""WITH {CURRENT_MANIFEST_CTE}, {FILLED_CTE}
SELECT survived, count(*) AS rows, avg(fare) AS mean_fare FROM k GROUP BY survived"""


def mean_class_by_fare(spark: SparkSession, root: str) -> DataFrame:
    """Mean ticket class per fare of the passengers to score; missing fares get the labelled median."""
    train = materialize(current_manifest_records(spark, root, "fare"))
    score = current_records(tables.boarding(spark, root), keep=["fare", "pclass"])
    return _filled_fares(train, score).groupBy("fare").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("pclass").alias("mean_pclass")
    )


def survival_rate_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate per single year of age after the random fill."""
    cur = materialize(current_manifest_records(spark, root, "age", "survived"))
    return profile.target_rate(impute_random(cur, "age", "passenger_id", seed=0), "age", "survived")


def survival_rate_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate per equal-width band of ages after the random fill."""
    cur = materialize(current_manifest_records(spark, root, "age", "survived"))
    filled = impute_random(cur, "age", "passenger_id", seed=0)
    bins = width_bins(filled, "age", 5)
    out = profile.target_rate_by_bin(spark, filled, "age", "survived", bins)
    return out.withColumnRenamed("bin", "band")


SURVIVAL_RATE_BY_AGE_BAND_SQL = f"""WITH {CURRENT_MANIFEST_CTE},
st AS (
  SELECT avg(age) FILTER (WHERE NOT isnan(age)) AS m,
         stddev_samp(age) FILTER (WHERE NOT isnan(age)) AS s FROM cur
),
par AS (SELECT m, s, CAST(trunc(m - s) AS BIGINT) AS lo, CAST(trunc(m + s) AS BIGINT) AS hi FROM st),
filled AS (
  SELECT CASE WHEN age IS NOT NULL AND NOT isnan(age) THEN CAST(trunc(age) AS INTEGER)
              WHEN s IS NULL OR hi <= lo THEN CAST(trunc(m) AS INTEGER)
              ELSE CAST(lo + (('0x' || substr(md5('0:' || passenger_id::VARCHAR), 1, 8))::BIGINT
                              % (hi - lo)) AS INTEGER) END AS age,
         survived
  FROM cur, par
),
mm AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi FROM filled),
edges AS (
  SELECT [lo - (hi - lo) / 1000, lo + (hi - lo) / 5, lo + 2 * ((hi - lo) / 5),
          lo + 3 * ((hi - lo) / 5), lo + 4 * ((hi - lo) / 5), hi] AS e FROM mm
),
bands AS (SELECT b AS band, e[b + 1] AS lower, e[b + 2] AS upper FROM edges, range(5) t(b)),
coded AS (
  SELECT CASE WHEN age <= e[2] THEN 0 WHEN age <= e[3] THEN 1 WHEN age <= e[4] THEN 2
              WHEN age <= e[5] THEN 3 ELSE 4 END AS band, survived
  FROM filled, edges
)
SELECT CAST(bands.band AS INTEGER) AS band, lower, upper, count(coded.band) AS rows,
       avg(coded.survived) AS rate
FROM bands LEFT JOIN coded ON bands.band = coded.band
GROUP BY bands.band, lower, upper"""


def port_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, mean class, mean fare (median-filled) and mean family size per port."""
    cur = materialize(current_manifest_records(spark, root, "embarked", "pclass", "fare", "sibsp", "parch"))
    med = exact_median(cur, "fare")
    fare = fill_missing("fare", med) if med is not None else nan_to_null("fare")
    return profile.group_means(
        cur.withColumn("embarked", clean_upper("embarked")),
        "embarked",
        {
            "mean_pclass": F.col("pclass"),
            "mean_fare": fare,
            "mean_family_size": F.col("sibsp") + F.col("parch") + 1,
        },
    )


PORT_PROFILE_SQL = f"""WITH {CURRENT_MANIFEST_CTE},
med AS (SELECT median(fare) AS m FROM cur WHERE fare IS NOT NULL AND NOT isnan(fare))
SELECT upper(trim(embarked)) AS embarked, count(*) AS rows, avg(pclass) AS mean_pclass,
       avg(CASE WHEN fare IS NOT NULL AND NOT isnan(fare) THEN fare ELSE m END) AS mean_fare,
       avg(sibsp + parch + 1) AS mean_family_size
FROM cur, med WHERE embarked IS NOT NULL GROUP BY 1"""

_PORT_COUNT_COLUMNS = [
    "passenger_id", "survived", "pclass", "name", "sex", "age",
    "sibsp", "parch", "ticket", "fare", "cabin",
]


def port_counts(spark: SparkSession, root: str) -> DataFrame:
    """Present values of every other column per cleaned port (NaN is missing)."""
    cur = current_manifest_records(spark, root, *_PORT_COUNT_COLUMNS, "embarked").withColumn("embarked", clean_upper("embarked"))
    return profile.group_counts(cur, "embarked", _PORT_COUNT_COLUMNS)


PORT_COUNTS_SQL = f"""WITH {CURRENT_MANIFEST_CTE}
SELECT upper(trim(embarked)) AS embarked, count(passenger_id) AS n_passenger_id,
       count(survived) AS n_survived, count(pclass) AS n_pclass, count(name) AS n_name,
       count(sex) AS n_sex, count(age) FILTER (WHERE NOT isnan(age)) AS n_age,
       count(sibsp) AS n_sibsp, count(parch) AS n_parch, count(ticket) AS n_ticket,
       count(fare) FILTER (WHERE NOT isnan(fare)) AS n_fare, count(cabin) AS n_cabin
FROM cur WHERE embarked IS NOT NULL GROUP BY 1"""


def column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, deviation, median, min and missing count of age and fare."""
    cur = materialize(current_manifest_records(spark, root, "age", "fare"))
    return profile.column_stats(cur, ["age", "fare"])


COLUMN_STATS_SQL = f"""WITH {CURRENT_MANIFEST_CTE},
v AS (
  SELECT 'age' AS "column", CASE WHEN NOT isnan(age) THEN age END AS x FROM cur
  UNION ALL SELECT 'fare', CASE WHEN NOT isnan(fare) THEN fare END FROM cur
)
SELECT "column", avg(x) AS mean, stddev_samp(x) AS stddev, median(x) AS median, min(x) AS min,
       count(*) FILTER (WHERE x IS NULL) AS missing
FROM v GROUP BY 1"""


def fare_stats_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Median, max, mean, min of valid (known, non-zero) fares per class."""
    cur = materialize(current_manifest_records(spark, root, "pclass", "fare"))
    valid = cur.filter(known("fare") & (F.col("fare") != 0))
    return profile.group_stats(valid, "pclass", "fare")


FARE_STATS_BY_CLASS_SQL = f"""WITH {CURRENT_MANIFEST_CTE}
SELECT pclass, count(*) AS rows, median(fare) AS median, max(fare) AS max, avg(fare) AS mean,
       min(fare) AS min
FROM cur WHERE pclass IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare) AND fare <> 0
GROUP BY pclass"""


def schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, present and missing count of every stored manifest column."""
    return profile.schema_profile(tables.manifest(spark, root))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and distinct keys of the four passenger tables."""
    keys = {
        "manifest": ["passenger_id"],
        "boarding": ["passenger_id"],
        "manifest_lines": ["source_file", "line_no"],
        "submissions": ["run_id", "passenger_id"],
    }
    parts = [
        tables.read_table(spark, root, name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*[F.col(k) for k in ks]).alias("distinct_keys"),
        )
        for name, ks in keys.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ROW_COUNTS_SQL = """
SELECT 'manifest' AS table_name, count(*) AS rows, count(DISTINCT passenger_id) AS distinct_keys
FROM manifest
UNION ALL SELECT 'boarding', count(*), count(DISTINCT passenger_id) FROM boarding
UNION ALL SELECT 'manifest_lines', count(*), count(DISTINCT (source_file, line_no))
FROM manifest_lines
UNION ALL SELECT 'submissions', count(*), count(DISTINCT (run_id, passenger_id)) FROM submissions"""


def _schema_profile_sql() -> str:
    parts = []
    for f in tables.MANIFEST_SCHEMA.fields:
        t = f.dataType.simpleString()
        if t == "double":
            present = f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND NOT isnan({f.name}))"
        else:
            present = f"count({f.name})"
        parts.append(
            f"SELECT '{f.name}' AS \"column\", '{t}' AS type, {present} AS present, "
            f"count(*) - {present} AS missing FROM manifest"
        )
    return "\nUNION ALL ".join(parts)


SCHEMA_PROFILE_SQL = _schema_profile_sql()


def ticket_group_survival(spark: SparkSession, root: str) -> DataFrame:
    """Passengers and survival rate per shared ticket (group booking).

    One group booking can hold a large share of all records; the grouped
    aggregation pre-aggregates per partition, so a hot ticket costs one row
    per partition in the shuffle, not one per passenger.
    """
    cur = current_manifest_records(spark, root, "ticket", "survived")
    groups = profile.target_rate(cur, "ticket", "survived").withColumnRenamed("rows", "passengers")
    return groups.filter("passengers > 1")


TICKET_GROUP_SURVIVAL_SQL = f"""WITH {CURRENT_MANIFEST_CTE}
SELECT ticket, count(*) AS passengers, avg(survived) AS rate
FROM cur WHERE ticket IS NOT NULL GROUP BY ticket HAVING count(*) > 1"""


CORRELATED = ["age", "fare", "parch", "pclass", "sex", "sibsp", "survived"]


def attribute_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every two numeric attributes, over the records that know both.

    One pass over the records; a pair with a constant attribute has no correlation.
    """
    cur = current_manifest_records(spark, root, *CORRELATED)
    numbers = cur.select(
        *[nan_to_null(c).alias(c) if c in ("age", "fare") else F.col(c) for c in CORRELATED if c != "sex"],
        sex_code("sex").alias("sex"),
    )
    pairs = list(combinations(CORRELATED, 2))
    sums = []
    for a, b in pairs:
        x, y = (F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.col(c)).cast("double") for c in (a, b))
        sums.append(
            F.struct(
                F.count(x).alias("rows"),
                F.covar_pop(x, y).alias("together"),
                (F.stddev_pop(x) * F.stddev_pop(y)).alias("spread"),
            ).alias(f"{a}_{b}")
        )
    found = [F.struct(F.lit(a).alias("attribute_a"), F.lit(b).alias("attribute_b"), F.col(f"{a}_{b}").alias("s")) for a, b in pairs]
    correlation = F.when(F.col("p.s.spread") > 0, F.col("p.s.together") / F.col("p.s.spread")).alias("correlation")
    return numbers.agg(*sums).select(F.explode(F.array(*found)).alias("p")).select(
        "p.attribute_a", "p.attribute_b", "p.s.rows", correlation
    )


ATTRIBUTE_CORRELATIONS_SQL = f"""WITH {CURRENT_MANIFEST_CTE},
v AS (
  SELECT passenger_id, CASE WHEN NOT isnan(age) THEN age END AS age, CASE WHEN NOT isnan(fare) THEN fare END AS fare,
         parch::DOUBLE AS parch, pclass::DOUBLE AS pclass,
         CASE lower(trim(sex)) WHEN 'female' THEN 0.0 WHEN 'male' THEN 1.0 END::DOUBLE AS sex,
         sibsp::DOUBLE AS sibsp, survived::DOUBLE AS survived FROM cur
),
long AS (UNPIVOT v ON age, fare, parch, pclass, sex, sibsp, survived INTO NAME attribute VALUE value)
SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, count(*) AS rows,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM long a JOIN long b ON a.passenger_id = b.passenger_id AND a.attribute < b.attribute
GROUP BY 1, 2"""


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How often each feature code occurs in training and in scoring records, gaps included."""
    unfilled = Preparation(None, RandomFill(None, None, None, None, 0), None)
    train = prepare_train(current_manifest_records(spark, root, *TRAIN_COLUMNS), unfilled)
    both = train.unionByName(prepare_score(current_boarding_records(spark, root, *SCORE_COLUMNS), unfilled))
    codes = [F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias("code")) for c in FEATURES]
    counts = both.select("labelled", F.explode(F.array(*codes)).alias("c")).groupBy("c.feature", "c.code").agg(
        F.count_if("labelled").alias("training_rows"), F.count_if(~F.col("labelled")).alias("scoring_rows")
    )

    def share(rows: str) -> Column:
        # Every record has one code per feature, so a feature's rows are the table's.
        return F.try_divide(F.col(rows), F.sum(rows).over(Window.partitionBy("feature")))

    return counts.withColumn("training_share", share("training_rows")).withColumn("scoring_share", share("scoring_rows"))


FEATURE_DRIFT_SQL = f"""WITH {CURRENT_BOTH_CTE},
v AS (
  SELECT labelled, pclass, name, sex, embarked, sibsp + parch AS relatives,
         CASE WHEN NOT isnan(age) THEN trunc(age) END AS a, CASE WHEN NOT isnan(fare) THEN fare END AS f FROM pax
),
codes AS (
  SELECT labelled, unnest([
    {{'feature': 'pclass', 'code': pclass::INTEGER}},
    {{'feature': 'sex', 'code': CASE lower(trim(sex)) WHEN 'female' THEN 0 WHEN 'male' THEN 1 END}},
    {{'feature': 'age', 'code': CASE WHEN a <= 16 THEN 0 WHEN a <= 32 THEN 1 WHEN a <= 48 THEN 2
                                   WHEN a <= 64 THEN 3 WHEN a > 64 THEN 4 END}},
    {{'feature': 'fare', 'code': CASE WHEN f <= 7.925 THEN 0 WHEN f <= 14.5 THEN 1 WHEN f <= 31.275 THEN 2
                                    WHEN f > 31.275 THEN 3 END}},
    {{'feature': 'embarked', 'code': CASE COALESCE(upper(trim(embarked)), 'C') WHEN 'S' THEN 0 WHEN 'Q' THEN 1
                                        WHEN 'C' THEN 2 END}},
    {{'feature': 'is_alone', 'code': CASE WHEN relatives = 0 THEN 1 ELSE 0 END}},
    {{'feature': 'title', 'code': COALESCE({TITLE_CODE_EXPR}, 0)}}
  ]) AS c FROM v
)
SELECT c.feature AS feature, COALESCE(c.code::VARCHAR, 'missing') AS code,
       count(*) FILTER (WHERE labelled) AS training_rows, count(*) FILTER (WHERE NOT labelled) AS scoring_rows,
       training_rows / (SELECT nullif(count(*), 0) FROM cur) AS training_share,
       scoring_rows / (SELECT nullif(count(*), 0) FROM curb) AS scoring_share
FROM codes GROUP BY 1, 2"""
