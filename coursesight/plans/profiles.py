"""User interest profiles from enrolments and course tags.

Each enrolment contributes its course's five tags with slot weights 3, 2.5, 2,
1.5 and 1.  Weights are summed per (user, name, tag); the five heaviest tags
form the profile.  A heavy user only makes one group larger: the sums are
pre-aggregated in every task, and the top five per group use a window whose
rank filter Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursesight.plans.keywords import english_tags, korean_tags
from coursesight.session import checkpoint_root, output_root, write_parquet
from coursesight.sources.csv import write_csv
from coursesight.sources.tables import read_table

# Weight of tag slots topword1..topword5.
SLOT_WEIGHTS = (3.0, 2.5, 2.0, 1.5, 1.0)
TOP_N = 5


def course_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags of English and Korean courses together."""
    return english_tags(spark, data_dir).unionByName(korean_tags(spark, data_dir))


def weighted_tags(enrolments: DataFrame, tags: DataFrame, platform: str = "udemy") -> DataFrame:
    """(user_id, platform, name, seq, slot, tag, weight) per matched enrolment and tag slot.

    Slots with a NULL tag are kept with a NULL tag so a user whose courses have
    no tags still shows up.
    """
    kept = enrolments.where(F.col("platform") == platform)
    joined = kept.join(tags.withColumnRenamed("id", "lecture_id"), "lecture_id")
    slots = F.array(*[F.struct(F.lit(i + 1).alias("slot"), F.col(f"topword{i + 1}").alias("tag"),
                               F.lit(w).alias("weight")) for i, w in enumerate(SLOT_WEIGHTS)])
    return joined.select("user_id", "platform", "name", "seq", F.explode(slots).alias("s")).select(
        "user_id", "platform", "name", "seq", "s.slot", "s.tag", "s.weight")


def tag_totals(weighted: DataFrame) -> DataFrame:
    """Per (user_id, platform, name, tag): summed weight and first (seq, slot) seen."""
    return (weighted.where(F.col("tag").isNotNull())
            .groupBy("user_id", "platform", "name", "tag")
            .agg(F.sum("weight").alias("weight"), F.min(F.struct("seq", "slot")).alias("first")))


def user_tag_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's total weight per tag over all enrolled, tagged courses."""
    checkpoint_root(spark)
    weighted = weighted_tags(read_table(spark, data_dir, "enrolments"), course_tags(spark, data_dir).checkpoint())
    return tag_totals(weighted).select("user_id", "name", "tag", "weight")


def profiles_of(weighted: DataFrame, n: int = TOP_N) -> DataFrame:
    groups = ["user_id", "platform", "name"]
    totals = tag_totals(weighted)
    # A course listed in both tag tables can tie two tags on (seq, slot); the tag breaks it.
    w = Window.partitionBy(*groups).orderBy(F.col("weight").desc(), F.col("first").asc(), F.col("tag").asc())
    top = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    picked = top.groupBy(*groups).agg(F.sort_array(F.collect_list(F.struct("rank", "tag"))).alias("t"))
    firsts = weighted.groupBy(*groups).agg(F.min("seq").alias("first_seq"))
    rows = firsts.join(picked, groups, "left").select(
        *groups, "first_seq", *[F.get(F.col("t"), i)["tag"].alias(f"topword{i + 1}") for i in range(n)])
    cols = ["platform", "name"] + [f"topword{i + 1}" for i in range(n)]
    best = rows.groupBy("user_id").agg(F.min_by(F.struct(*cols), "first_seq").alias("r"))
    return best.select("user_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five interest tags per user; written as UTF-8 CSV with a byte-order mark and header."""
    out = output_root(spark, data_dir, out_dir)
    checkpoint_root(spark)
    weighted = weighted_tags(read_table(spark, data_dir, "enrolments"), course_tags(spark, data_dir).checkpoint())
    profiles = write_parquet(profiles_of(weighted), f"{out}/user_profiles")
    write_csv(profiles, f"{out}/user_profiles_csv", bom=True)
    return profiles
