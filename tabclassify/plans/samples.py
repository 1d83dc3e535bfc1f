"""Jobs that inspect and prepare the delivered sample table before training.

``tumor_samples`` holds one row per delivered biopsy sample: an id, the
diagnosis as sent, twenty nucleus measures, the sending site and times.
Samples can be re-sent (exact copies with the same id); diagnoses and
measures can be dirty. These jobs profile that dirt, build the clean,
labelled and split training table, and check its balance.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclassify.functions.columns import MEASURES, clean_class, is_finite, split_hash, split_side
from tabclassify.operators import curves, prepare, twins
from tabclassify.sources.sinks import materialize, output_path, write_result
from tabclassify.sources.tables import CONFIRMATIONS, SAMPLES, SCORES, SITES, read_table

DEFAULT_EXCLUDED = ("site_id", "collected_at", "received_at")


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SAMPLES)


def _labelled(spark: SparkSession, root: str, extra=()) -> DataFrame:
    valid = prepare.valid_samples(_samples(spark, root), extra=extra)
    return prepare.encode_labels(valid, prepare.label_index(valid))


def sample_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The sample table with re-sent copies removed, one row per id, nothing else cleaned.

    Writes the deduplicated table and returns it read back.
    """
    samples = _samples(spark, root)
    path = write_result(prepare.dedup_samples(samples), output_path(spark, "sample_dedup"))
    return spark.read.parquet(path).select(*samples.columns)


def diagnosis_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each raw diagnosis value, the class it maps to (B, M or null), rows and distinct ids.

    Two aggregation levels, both combined on the map side: (value, id) pairs
    first, then values, so no distinct-count state is kept per value.
    """
    pairs = _samples(spark, root).groupBy("diagnosis", "id").agg(F.count("*").alias("rows"))
    return (pairs.groupBy("diagnosis")
            .agg(F.sum("rows").alias("n_rows"), F.count("*").alias("n_ids"))
            .select(F.col("diagnosis").alias("raw_diagnosis"), clean_class("diagnosis").alias("class"),
                    F.col("n_rows").cast("bigint"), F.col("n_ids").cast("bigint")))


def feature_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per measure column, in table order: null, NaN, infinite and negative counts over
    distinct samples, the finite range, and whether training may use it silently.

    One aggregate over all twenty columns, then one row per column.
    """
    rows = prepare.dedup_samples(_samples(spark, root), MEASURES)
    aggs = []
    for m in MEASURES:
        x = F.col(m)
        finite = is_finite(m)
        aggs += [F.count_if(x.isNull()).alias(f"{m}__null"),
                 F.count_if(F.isnan(x)).alias(f"{m}__nan"),
                 F.count_if(x.isNotNull() & ~F.isnan(x) & ~finite).alias(f"{m}__inf"),
                 F.count_if(finite & (x < 0)).alias(f"{m}__neg"),
                 F.min(F.when(finite, x)).alias(f"{m}__min"),
                 F.max(F.when(finite, x)).alias(f"{m}__max")]
    wide = rows.agg(*aggs)
    entry = lambda i, m: F.struct(
        F.lit(m).alias("column_name"), F.lit(i).alias("position"),
        F.col(f"{m}__null").alias("n_null"), F.col(f"{m}__nan").alias("n_nan"),
        F.col(f"{m}__inf").alias("n_infinite"), F.col(f"{m}__neg").alias("n_negative"),
        F.col(f"{m}__min").alias("min_value"), F.col(f"{m}__max").alias("max_value"))
    out = wide.select(F.explode(F.array(*[entry(i, m) for i, m in enumerate(MEASURES, 1)])).alias("c"))
    return out.select("c.*").withColumn(
        "ok", (F.col("n_null") == 0) & (F.col("n_nan") == 0) & (F.col("n_infinite") == 0))


def select_target(spark: SparkSession, root: str, target: str = "diagnosis",
                  id_col: str = "id") -> DataFrame:
    """The id and the class column exactly as stored, every row kept."""
    samples = _samples(spark, root)
    return samples.select(prepare.resolve_column(samples, id_col), prepare.resolve_column(samples, target))


def select_features(spark: SparkSession, root: str, id_col: str = "id", target: str = "diagnosis",
                    excluded=DEFAULT_EXCLUDED) -> DataFrame:
    """Every column but the id, the class and the excluded metadata, in table order."""
    samples = _samples(spark, root)
    drop = {prepare.resolve_column(samples, id_col), prepare.resolve_column(samples, target)}
    drop |= {c for c in samples.columns if c.lower() in {e.lower() for e in excluded}}
    return samples.select(*[c for c in samples.columns if c not in drop])


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Each valid sample's twenty measures packed, unscaled and in order, as the model sees them."""
    valid = prepare.valid_samples(_samples(spark, root))
    return prepare.assemble(valid).select("id", vector_to_array("features").alias("features"))


def fit_label_index(spark: SparkSession, root: str) -> DataFrame:
    """Classes of the valid samples numbered by falling frequency: the rarer is 1.0."""
    return prepare.label_index(prepare.valid_samples(_samples(spark, root))).select("class", "label", "n")


def encode_label(spark: SparkSession, root: str) -> DataFrame:
    """Every valid sample with its class and numeric label."""
    return _labelled(spark, root).select("id", "class", "label")


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Valid samples with their split hash and side: train when h % 100 < 80."""
    return prepare.with_split(_labelled(spark, root)).select("id", "label", "h", "split")


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    """Training samples with their cross-validation fold, (h div 100) % 5."""
    rows = prepare.with_split(_labelled(spark, root))
    return rows.where(F.col("split") == "train").select("id", "label", "fold")


def random_split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Valid samples split at random, weights 0.8 / 0.2, seed 42."""
    return prepare.random_split(_labelled(spark, root)).select("id", "label", "split")


def split_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Valid samples per split and class, always four rows, with the class share of each split."""
    rows = prepare.with_split(prepare.valid_samples(_samples(spark, root)))
    cells = [(s, c) for s in ("train", "test") for c in ("B", "M")]
    wide = rows.agg(*[F.count_if((F.col("split") == s) & (F.col("class") == c)).alias(f"{s}_{c}")
                      for s, c in cells])
    cell = lambda s, c: F.struct(
        F.lit(s).alias("split"), F.lit(c).alias("class"), F.col(f"{s}_{c}").alias("n"),
        F.try_divide(F.col(f"{s}_{c}").cast("double"),
                     (F.col(f"{s}_B") + F.col(f"{s}_M")).cast("double")).alias("share"))
    return wide.select(F.explode(F.array(*[cell(s, c) for s, c in cells])).alias("c")).select("c.*")


def fold_class_balance(spark: SparkSession, root: str, num_folds: int = 5) -> DataFrame:
    """Training samples per fold and class, all folds listed, usable when both classes appear."""
    rows = prepare.with_split(prepare.valid_samples(_samples(spark, root)), num_folds=num_folds)
    rows = rows.where(F.col("split") == "train")
    wide = rows.agg(*[F.count_if((F.col("fold") == k) & (F.col("class") == c)).alias(f"f{k}_{c}")
                      for k in range(num_folds) for c in ("B", "M")])
    entry = lambda k: F.struct(
        F.lit(k).alias("fold"), (F.col(f"f{k}_B") + F.col(f"f{k}_M")).alias("n"),
        F.col(f"f{k}_B").alias("n_b"), F.col(f"f{k}_M").alias("n_m"),
        ((F.col(f"f{k}_B") > 0) & (F.col(f"f{k}_M") > 0)).alias("usable"))
    return wide.select(F.explode(F.array(*[entry(k) for k in range(num_folds)])).alias("c")).select("c.*")


def site_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per site in the site list: distinct samples, valid B and M, invalid, malignant share."""
    rows = prepare.with_class(prepare.dedup_samples(_samples(spark, root), ["diagnosis", *MEASURES, "site_id"]))
    valid = prepare.validity()
    per_site = rows.groupBy("site_id").agg(
        F.count("*").alias("n_samples"),
        F.count_if(valid & (F.col("class") == "B")).alias("n_b"),
        F.count_if(valid & (F.col("class") == "M")).alias("n_m"),
        F.count_if(~valid).alias("n_invalid"))
    sites = read_table(spark, root, SITES).select("site_id", "site_code")
    out = sites.join(per_site, "site_id", "left").fillna(0, subset=["n_samples", "n_b", "n_m", "n_invalid"])
    return out.select(
        "site_id", "site_code", *[F.col(c).cast("bigint") for c in ("n_samples", "n_b", "n_m", "n_invalid")],
        F.try_divide(F.col("n_m").cast("double"), (F.col("n_b") + F.col("n_m")).cast("double"))
        .alias("malignant_share"))


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ids, ascending: a quick look at the table.

    The limit is the point of the job; Spark keeps a top-n per partition and
    merges them, so the table is never sorted as a whole.
    """
    return _samples(spark, root).orderBy(F.col("id").asc()).limit(n)


def site_measure_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far each site's distribution of each measure lies from that of all other sites together.

    The distance is the largest difference between the shares of values from any point on. It is
    reached at one of the site's own values or just beside it, so running counts there suffice:
    those of the site, and those of all sites. Values are cut into ranges, and each range starts
    from the counts of those above, so both are taken in one pass over the values of a range.
    """
    rows = prepare.dedup_samples(_samples(spark, root), ["site_id", *MEASURES])
    # A measure goes by its place in the list until the end, which moves less than its name.
    values = rows.select("site_id", F.posexplode(F.array(*MEASURES)).alias("place", "score")).where(is_finite("score"))
    counts = materialize(values.groupBy("place", "site_id", (F.col("score") + 0.0).alias("score")).agg(F.count("*").alias("here")))
    ranged = curves.with_ranges(counts, ["place"])

    # One row per site, measure and range at most.
    sums = materialize(ranged.groupBy("place", "site_id", F.col("range").cast("double").alias("score")).agg(F.sum("here").alias("here")))
    own = curves.cumulative_counts(sums, ["place", "site_id"], ["here"])
    every = curves.cumulative_counts(sums.groupBy("place", "score").agg(F.sum("here").alias("here")), ["place"], ["here"])
    top, above, none = F.lit(float("inf")), F.col("cum_here") - F.col("here"), F.lit(0).cast("bigint")
    start = lambda table, site, here, total: table.select(
        "place", F.col("score").cast("int").alias("range"), site.alias("site_id"), top.alias("score"), here.alias("here"), total.alias("total"))
    started = (ranged.withColumn("total", F.col("here"))
               .unionByName(start(own, F.col("site_id"), above, none))
               .unionByName(start(every, F.lit(None).cast("int"), none, above)))

    # Both windows keep to one range, so rows move once.
    down = Window.partitionBy("place", "range").orderBy(F.desc("score"))
    # The first of equal scores has only higher ones before it, and hands their count on to the others.
    first = F.row_number().over(down) == F.rank().over(down)
    running = (started.withColumn("all_cum", F.sum("total").over(down))
               .withColumn("higher", F.when(first, F.sum("total").over(down.rowsBetween(Window.unboundedPreceding, -1))))
               .withColumn("all_above", F.max("higher").over(down))
               .withColumn("cum_here", F.sum("here").over(Window.partitionBy("place", "range", "site_id").orderBy(F.desc("score")))))

    # One row per site and measure, and one per measure: small whatever the number of samples.
    n_site = sums.groupBy("site_id", "place").agg(F.sum("here").alias("n_site"))
    n_all = sums.groupBy("place").agg(F.sum("here").alias("n_all"))
    met = running.where(F.col("score") < top).join(F.broadcast(n_site), ["site_id", "place"]).join(F.broadcast(n_all), "place")
    apart = lambda site, total: F.abs(F.try_divide(site, F.col("n_site")) - F.try_divide(total - site, F.col("n_all") - F.col("n_site")))
    at, beside = apart(F.col("cum_here"), F.col("all_cum")), apart(F.col("cum_here") - F.col("here"), F.col("all_above"))
    shifts = met.groupBy("site_id", "place").agg(F.max(F.greatest(at, beside)).alias("shift"))
    base = rows.select("site_id").distinct().select("site_id", F.posexplode(F.array(*map(F.lit, MEASURES))).alias("place", "measure"))
    n = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (base.join(n_site, ["site_id", "place"], "left").join(shifts, ["site_id", "place"], "left").join(F.broadcast(n_all), "place", "left")
            .select("site_id", "measure", n("n_site").alias("n_site"), (n("n_all") - n("n_site")).alias("n_other"), "shift"))


def training_label_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's class as delivered and as pathology confirmed it last, and which one to train on.

    Confirmations are folded to one per log entry, then to one per sample, before they meet the samples.
    """
    latest = lambda rows, key: rows.groupBy(key).agg(F.max(F.struct("confirmed_at", "confirmation_id", "confirmed")).alias("last")).select(key, "last.*")
    arrived = read_table(spark, root, CONFIRMATIONS).select("score_id", "confirmed_at", "confirmation_id", F.col("label").alias("confirmed"))
    entries = read_table(spark, root, SCORES).select("score_id", F.col("sample_id").alias("id")).distinct()
    confirmed = latest(latest(arrived, "score_id").join(entries, "score_id"), "id").select("id", "confirmed")
    kind = clean_class("diagnosis")
    delivered = prepare.dedup_samples(_samples(spark, root), ["diagnosis"]).select(
        "id", F.when(kind == "M", 1.0).when(kind == "B", 0.0).alias("delivered"))
    return delivered.groupBy("id").agg(F.max("delivered").alias("delivered")).join(confirmed, "id", "left").select(
        "id", "delivered", "confirmed", F.coalesce("confirmed", "delivered").alias("label"),
        F.coalesce(F.col("confirmed") != F.col("delivered"), F.lit(False)).alias("conflict"))


def leak_free_split(spark: SparkSession, root: str) -> DataFrame:
    """The training and test sides of all valid samples, with every biopsy on one side only, even if
    it was registered under several ids."""
    found = twins.biopsy_ids(prepare.with_class(_samples(spark, root)).where(prepare.validity()))
    return found.select("id", "biopsy_id", split_side(split_hash("biopsy_id")).alias("split"))
