"""Jobs over the long measurement table: ingest, audits, profiles and folds.

Each job takes the session and the folder holding the tables, and returns a
DataFrame. SQL constants beside a job state the same result in plain SQL
over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sward.functions.columns import date_parts, expected_sample_id, uniform
from sward.functions.ranking import global_rank
from sward.operators.inputs import fit_categories
from sward.operators.quality import composite_audit as composite_audit_op
from sward.operators.quality import duplicate_keys as duplicate_keys_op
from sward.operators.reshape import ID_COLUMNS, pivot_wide
from sward.operators.targets import WIDE_TARGET_ORDER
from sward.session import new_run_dir
from sward.sources.tables import read_table, relative_image_path

log = logging.getLogger("sward")

TARGETS = WIDE_TARGET_ORDER


def _long(spark, base_dir):
    return read_table(spark, base_dir, "biomass_long")


def _target_filter(name):
    return f"max(target) FILTER (WHERE target_name = '{name}') AS {name}"


# ---------------------------------------------------------------- ingest

def conflict_free(long: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop exact repeats, then quarantine every (image, target) key with two rows.

    Returns the clean rows and the quarantined keys with their row counts.
    """
    distinct = long.distinct()
    conflicts = (distinct.groupBy("image_path", "target_name")
                 .agg(F.count(F.lit(1)).alias("n_distinct_rows"))
                 .where(F.col("n_distinct_rows") > 1))
    clean = distinct.join(conflicts.select("image_path", "target_name"),
                          ["image_path", "target_name"], "left_anti")
    return clean, conflicts


def wide_observations(long: DataFrame) -> DataFrame:
    """One row per combination of the six id columns with five targets and date parts."""
    clean, _ = conflict_free(long)
    wide = pivot_wide(clean, ID_COLUMNS, TARGETS)
    return wide.withColumns(date_parts("Sampling_Date")).select(
        *ID_COLUMNS, *TARGETS, "year", "month", "day", "dayofyear")


def ingest_observations(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        quarantine_dir: str | None = None) -> DataFrame:
    """Publish the wide measurement table after key and composite checks.

    Every row of a conflicting key is written to a quarantine table, composites
    that disagree with their parts are reported as a warning, and the wide
    table is written clustered by image so later joins on the key read
    sorted files. The returned frame reads the written table back.
    """
    long = _long(spark, base_dir)
    clean, conflicts = conflict_free(long)
    quarantine_dir = quarantine_dir or new_run_dir(spark, "observations_quarantine")
    (long.join(conflicts.select("image_path", "target_name"), ["image_path", "target_name"], "left_semi")
     .select(long.columns).write.mode("errorifexists").parquet(quarantine_dir))
    n_conflict_rows = spark.read.parquet(quarantine_dir).count()
    if n_conflict_rows:
        log.warning("%d rows of conflicting (image_path, target_name) keys are quarantined in %s",
                    n_conflict_rows, quarantine_dir)
    wide = pivot_wide(clean, ID_COLUMNS, TARGETS).withColumns(date_parts("Sampling_Date")).select(
        *ID_COLUMNS, *TARGETS, "year", "month", "day", "dayofyear")
    out_dir = out_dir or new_run_dir(spark, "observations_wide")
    (wide.repartition("image_path").sortWithinPartitions("image_path")
     .write.mode("errorifexists").parquet(out_dir))
    written = spark.read.parquet(out_dir)
    n_bad = composite_audit_op(written).count()
    if n_bad:
        log.warning("%d stored composites differ from the sum of their parts by more than 1e-3",
                    n_bad)
    return written


DATE_PARTS_SQL = """
    CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}')
           OR regexp_full_match({c}, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}')
         THEN try_cast(printf('%04d-%02d-%02d',
              CAST(regexp_extract({c}, '^(\\d{{4}})[-/](\\d{{1,2}})[-/](\\d{{1,2}})$', 1) AS INT),
              CAST(regexp_extract({c}, '^(\\d{{4}})[-/](\\d{{1,2}})[-/](\\d{{1,2}})$', 2) AS INT),
              CAST(regexp_extract({c}, '^(\\d{{4}})[-/](\\d{{1,2}})[-/](\\d{{1,2}})$', 3) AS INT)) AS DATE)
    END"""

WIDE_OBSERVATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM biomass_long),
bad AS (SELECT image_path, target_name FROM d GROUP BY 1, 2 HAVING count(*) > 1),
c AS (SELECT d.* FROM d ANTI JOIN bad USING (image_path, target_name)),
w AS (
  SELECT image_path, Sampling_Date, State, Species, Pre_GSHH_NDVI, Height_Ave_cm,
         {', '.join(_target_filter(t) for t in TARGETS)}
  FROM c
  WHERE image_path IS NOT NULL AND Sampling_Date IS NOT NULL AND State IS NOT NULL
    AND Species IS NOT NULL AND Pre_GSHH_NDVI IS NOT NULL AND Height_Ave_cm IS NOT NULL
  GROUP BY ALL),
p AS (SELECT *, {DATE_PARTS_SQL.format(c='Sampling_Date')} AS dt FROM w
      WHERE NOT ({' AND '.join(f'{t} IS NULL' for t in TARGETS)}))
SELECT image_path, Sampling_Date, State, Species, Pre_GSHH_NDVI, Height_Ave_cm,
       {', '.join(TARGETS)},
       CAST(year(dt) AS INT) AS year, CAST(month(dt) AS INT) AS month,
       CAST(day(dt) AS INT) AS day, CAST(dayofyear(dt) AS INT) AS dayofyear
FROM p
"""


# ---------------------------------------------------------------- audits

def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every repeated (image_path, target_name) key with its row and value counts."""
    return duplicate_keys_op(_long(spark, base_dir), ["image_path", "target_name"], "target")


DUPLICATE_KEYS_SQL = """
SELECT image_path, target_name, count(*) AS n_rows,
       count(DISTINCT target) + max(CASE WHEN target IS NULL THEN 1 ELSE 0 END) AS n_values,
       count(DISTINCT struct_pack(sample_id, image_path, Sampling_Date, State, Species,
             Pre_GSHH_NDVI, Height_Ave_cm, target_name, target)) = 1 AS identical
FROM biomass_long GROUP BY image_path, target_name HAVING count(*) > 1
"""


def image_maxima(long: DataFrame) -> DataFrame:
    """Per image, the largest non-null value of each target."""
    return pivot_wide(long, ["image_path"], TARGETS, drop_all_null=False)


def composite_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images whose stored GDM or total differs from the sum of its parts by > 0.001 g."""
    return composite_audit_op(image_maxima(_long(spark, base_dir)))


COMPOSITE_AUDIT_SQL = f"""
WITH w AS (SELECT image_path, {', '.join(_target_filter(t) for t in TARGETS)}
           FROM biomass_long GROUP BY image_path),
c AS (
  SELECT image_path, 'GDM_g' AS composite, GDM_g AS stored,
         coalesce(Dry_Green_g, 0) + coalesce(Dry_Clover_g, 0) AS parts_sum FROM w
  UNION ALL
  SELECT image_path, 'Dry_Total_g', Dry_Total_g,
         coalesce(Dry_Green_g, 0) + coalesce(Dry_Dead_g, 0) + coalesce(Dry_Clover_g, 0) FROM w)
SELECT image_path, composite, stored, parts_sum, stored - parts_sum AS diff
FROM c WHERE stored IS NOT NULL AND abs(stored - parts_sum) > 0.001
"""


def floored_mean_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of repeated measurements per image and target, floored to whole grams."""
    wide = pivot_wide(_long(spark, base_dir), ["image_path"], TARGETS, agg="avg")
    return wide.select("image_path", *[F.floor(F.col(t)).cast("long").alias(t) for t in TARGETS])


FLOORED_MEAN_TARGETS_SQL = f"""
SELECT image_path, {', '.join(f"CAST(floor(avg(target) FILTER (WHERE target_name = '{t}')) AS BIGINT) AS {t}" for t in TARGETS)}
FROM biomass_long GROUP BY image_path
HAVING count(target) FILTER (WHERE target_name IN ({', '.join(repr(t) for t in TARGETS)})) > 0
"""


def sampling_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct sampling-date text with its parsed parts and row count."""
    counts = _long(spark, base_dir).groupBy("Sampling_Date").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumns(date_parts("Sampling_Date")).select(
        "Sampling_Date", "year", "month", "day", "dayofyear", "n_rows")


SAMPLING_DATE_PARTS_SQL = f"""
WITH g AS (SELECT Sampling_Date, count(*) AS n_rows FROM biomass_long GROUP BY Sampling_Date),
p AS (SELECT *, {DATE_PARTS_SQL.format(c='Sampling_Date')} AS dt FROM g)
SELECT Sampling_Date, CAST(year(dt) AS INT) AS year, CAST(month(dt) AS INT) AS month,
       CAST(day(dt) AS INT) AS day, CAST(dayofyear(dt) AS INT) AS dayofyear, n_rows FROM p
"""


def sample_id_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose sample_id is not ``<file stem>__<target_name>``."""
    cols = ["sample_id", "image_path", "target_name"]
    both = (_long(spark, base_dir).select(F.lit("biomass_long").alias("source"), *cols)
            .unionByName(read_table(spark, base_dir, "test_requests")
                         .select(F.lit("test_requests").alias("source"), *cols)))
    exp = expected_sample_id("image_path", "target_name")
    return (both.withColumn("expected_id", exp)
            .where(~F.col("sample_id").eqNullSafe(F.col("expected_id")))
            .distinct())


SAMPLE_ID_MISMATCHES_SQL = """
WITH b AS (
  SELECT 'biomass_long' AS source, sample_id, image_path, target_name FROM biomass_long
  UNION ALL
  SELECT 'test_requests', sample_id, image_path, target_name FROM test_requests),
e AS (SELECT *, regexp_replace(string_split(image_path, '/')[-1], '\\.[^.]*$', '') || '__' || target_name
              AS expected_id FROM b)
SELECT DISTINCT source, sample_id, image_path, target_name, expected_id FROM e
WHERE sample_id IS DISTINCT FROM expected_id
"""


# ---------------------------------------------------------------- requests and preview

def dedupe_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scoring request per test image: the row with the smallest sample_id."""
    req = read_table(spark, base_dir, "test_requests")
    first = req.groupBy("image_path").agg(F.min(F.struct("sample_id", "target_name")).alias("r"))
    return first.select("image_path", "r.sample_id", "r.target_name")


DEDUPE_REQUESTS_SQL = """
SELECT image_path, min(sample_id) AS sample_id, arg_min(target_name, sample_id) AS target_name
FROM test_requests GROUP BY image_path
"""


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n measurement rows in (image_path, target_name, target) order."""
    return _long(spark, base_dir).orderBy(
        F.col("image_path").asc(), F.col("target_name").asc(), F.col("target").asc_nulls_last()
    ).limit(n)


PREVIEW_ROWS_SQL = """
SELECT * FROM biomass_long ORDER BY image_path, target_name, target NULLS LAST LIMIT 5
"""


# ---------------------------------------------------------------- profiles

def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct images in the measurement, request and packed tables; distinct packed labels.

    The four inputs are tagged and unioned so one aggregation counts them all.
    """
    tagged = (
        _long(spark, base_dir).select(F.lit(0).alias("t"), F.col("image_path").alias("k"))
        .unionByName(read_table(spark, base_dir, "test_requests")
                     .select(F.lit(1).alias("t"), F.col("image_path").alias("k")))
        .unionByName(read_table(spark, base_dir, "packed_images")
                     .select(F.lit(2).alias("t"), F.col("image_path").alias("k")))
        .unionByName(read_table(spark, base_dir, "packed_images").where(F.col("split") == "train")
                     .select(F.lit(3).alias("t"), F.col("label").cast("string").alias("k"))))
    names = ["n_train_images", "n_test_images", "n_packed_images", "n_packed_labels"]
    per = tagged.where(F.col("k").isNotNull()).groupBy("t").agg(F.count_distinct("k").alias("n"))
    pivoted = per.groupBy().pivot("t", [0, 1, 2, 3]).agg(F.first("n"))
    return pivoted.select(*[F.coalesce(F.col(str(i)), F.lit(0)).cast("long").alias(n)
                            for i, n in enumerate(names)])


DISTINCT_COUNTS_SQL = """
SELECT (SELECT count(DISTINCT image_path) FROM biomass_long) AS n_train_images,
       (SELECT count(DISTINCT image_path) FROM test_requests) AS n_test_images,
       (SELECT count(DISTINCT image_path) FROM packed_images) AS n_packed_images,
       (SELECT count(DISTINCT label) FROM packed_images WHERE split = 'train') AS n_packed_labels
"""


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images per State and per Species value; ``is_max`` marks the most frequent."""
    long = _long(spark, base_dir)
    pairs = long.select(
        "image_path",
        F.explode(F.array(
            F.struct(F.lit("State").alias("column_name"), F.col("State").alias("value")),
            F.struct(F.lit("Species").alias("column_name"), F.col("Species").alias("value")),
        )).alias("p")).select("p.column_name", "p.value", "image_path").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count_distinct("image_path").alias("n_images"))
    top = F.max("n_images").over(Window.partitionBy("column_name"))
    return counts.withColumn("is_max", F.col("n_images") == top)


CATEGORY_COUNTS_SQL = """
WITH p AS (
  SELECT 'State' AS column_name, State AS value, image_path FROM biomass_long WHERE State IS NOT NULL
  UNION ALL
  SELECT 'Species', Species, image_path FROM biomass_long WHERE Species IS NOT NULL),
c AS (SELECT column_name, value, count(DISTINCT image_path) AS n_images FROM p GROUP BY 1, 2)
SELECT *, n_images = max(n_images) OVER (PARTITION BY column_name) AS is_max FROM c
"""


def top_species(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The n species seen on most images, ranked; ties ordered by name."""
    counts = (_long(spark, base_dir).where(F.col("Species").isNotNull())
              .groupBy("Species").agg(F.count_distinct("image_path").alias("n_images")))
    top = counts.orderBy(F.desc("n_images"), F.asc("Species")).limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_images"), F.asc("Species"))).cast("int"))


TOP_SPECIES_SQL = """
SELECT Species, count(DISTINCT image_path) AS n_images,
       CAST(row_number() OVER (ORDER BY count(DISTINCT image_path) DESC, Species) AS INT) AS rank
FROM biomass_long WHERE Species IS NOT NULL GROUP BY Species
ORDER BY n_images DESC, Species LIMIT 50
"""


def species_counts_relabelled(spark: SparkSession, base_dir: str,
                              mapping: dict[str, str] | None = None,
                              max_length: int = 40, other: str = "Other_mix") -> DataFrame:
    """Images per species after renaming; names that land together are merged.

    Without a mapping, every name longer than ``max_length`` becomes ``other``.
    """
    sp = F.col("Species")
    if mapping:
        lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        renamed = F.coalesce(F.element_at(lookup, sp), sp)
    else:
        renamed = F.when(F.length(sp) > max_length, F.lit(other)).otherwise(sp)
    return (_long(spark, base_dir).where(sp.isNotNull())
            .select(renamed.alias("species_label"), "image_path")
            .groupBy("species_label").agg(F.count_distinct("image_path").alias("n_images")))


SPECIES_COUNTS_RELABELLED_SQL = """
SELECT CASE WHEN length(Species) > 40 THEN 'Other_mix' ELSE Species END AS species_label,
       count(DISTINCT image_path) AS n_images
FROM biomass_long WHERE Species IS NOT NULL GROUP BY 1
"""

CORRELATION_COLUMNS = ["Pre_GSHH_NDVI", "Height_Ave_cm", *TARGETS]


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the seven columns over images.

    Per image, each column is its largest non-null value. All 49 pairs come
    from one aggregation of co-moments over complete pairs, so the table is
    read once; r is null below two pairs or when a side is constant.
    """
    long = _long(spark, base_dir)
    per_image = long.groupBy("image_path").agg(
        F.max("Pre_GSHH_NDVI").alias("Pre_GSHH_NDVI"),
        F.max("Height_Ave_cm").alias("Height_Ave_cm"),
        *[F.max(F.when(F.col("target_name") == t, F.col("target"))).alias(t) for t in TARGETS])
    cols = CORRELATION_COLUMNS
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a), F.col(b)
            aggs += [F.regr_count(y, x).alias(f"n|{a}|{b}"), F.regr_sxy(y, x).alias(f"sxy|{a}|{b}"),
                     F.regr_sxx(y, x).alias(f"sxx|{a}|{b}"), F.regr_syy(y, x).alias(f"syy|{a}|{b}")]
    moments = per_image.agg(*aggs)
    structs = []
    for a in cols:
        for b in cols:
            p, q = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
            n = F.col(f"`n|{p}|{q}`")
            sxx, syy, sxy = F.col(f"`sxx|{p}|{q}`"), F.col(f"`syy|{p}|{q}`"), F.col(f"`sxy|{p}|{q}`")
            ok = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy)
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    n.cast("long").alias("n_pairs"),
                                    F.when(ok, r).alias("r")))
    return moments.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def _correlation_sql() -> str:
    cols = CORRELATION_COLUMNS
    per_image = ("SELECT image_path, max(Pre_GSHH_NDVI) AS Pre_GSHH_NDVI, max(Height_Ave_cm) AS Height_Ave_cm, "
                 + ", ".join(_target_filter(t) for t in TARGETS) + " FROM biomass_long GROUP BY image_path")
    parts = []
    for a in cols:
        for b in cols:
            r = "1.0" if a == b else f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n_pairs, "
                f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                f"THEN {r} END AS r FROM w")
    return f"WITH w AS ({per_image})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator vectors of State and Species over the categories seen in the table.

    Values are numbered in code-point order in a table of their own, however
    many there are; a null or unseen value gives all zeros.
    """
    long = _long(spark, base_dir)
    combos = long.select("image_path", "State", "Species").distinct()
    return (fit_categories(long, ["State", "Species"]).encode(combos, {"State": "state_vec", "Species": "species_vec"})
            .select("image_path", "State", "Species", "state_vec", "species_vec"))


# ---------------------------------------------------------------- groups

def group_kfold(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Fold of each image: its position in text order, modulo k."""
    paths = _long(spark, base_dir).select("image_path").distinct()
    return assign_folds(paths, "image_path", k)


def assign_folds(groups: DataFrame, key: str, k: int = 5) -> DataFrame:
    ranked = global_rank(groups, [key], "__r")
    return ranked.select(key, ((F.col("__r") - 1) % k).cast("int").alias("fold"))


GROUP_KFOLD_SQL = """
SELECT image_path, CAST((row_number() OVER (ORDER BY image_path) - 1) % 5 AS INT) AS fold
FROM (SELECT DISTINCT image_path FROM biomass_long)
"""


def sample_groups(spark: SparkSession, base_dir: str, n: int = 160, seed: int = 42) -> DataFrame:
    """Exactly min(n, G) distinct images, uniformly without replacement.

    Each image gets a hashed uniform from (seed, path); the n smallest win.
    The draw does not depend on partitioning, and ``orderBy().limit()`` runs
    as a distributed top-n.
    """
    paths = _long(spark, base_dir).select("image_path").distinct()
    return (paths.withColumn("__u", uniform(f"groups/{seed}", "image_path"))
            .orderBy("__u", "image_path").limit(n).select("image_path"))


def images_of_state(spark: SparkSession, base_dir: str, state: str = "Tas") -> DataFrame:
    """File versions of the measured images of one state (exact text match)."""
    images = (_long(spark, base_dir).where(F.col("State") == F.lit(state))
              .select("image_path").distinct())
    files = (read_table(spark, base_dir, "image_files").select("path", "modification_time").distinct()
             .withColumn("image_path", relative_image_path("path")))
    return files.join(images, "image_path", "left_semi").select("path", "image_path", "modification_time")


IMAGES_OF_STATE_SQL = """
SELECT DISTINCT path, substr(path, 19) AS image_path, modification_time FROM image_files
WHERE starts_with(path, 'file:/mnt/pasture/')
  AND substr(path, 19) IN (SELECT image_path FROM biomass_long WHERE State = 'Tas')
"""


def approx_distinct_images(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct images per table, one pass each."""
    parts = [
        ("biomass_long", read_table(spark, base_dir, "biomass_long").select(F.col("image_path").alias("k"))),
        ("feature_store", read_table(spark, base_dir, "feature_store").select(F.col("image_path").alias("k"))),
        ("image_files", read_table(spark, base_dir, "image_files").select(F.col("path").alias("k"))),
    ]
    tagged = None
    for name, df in parts:
        t = df.select(F.lit(name).alias("table_name"), "k")
        tagged = t if tagged is None else tagged.unionByName(t)
    return tagged.groupBy("table_name").agg(
        F.approx_count_distinct("k", rsd).cast("double").alias("approx_images"))
