"""What learners could take next: curricula from their interests, and paths that others took."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursesight.functions.times import utc_date
from coursesight.plans.profiles import SLOT_WEIGHTS, course_tags, profiles_of, weighted_tags
from coursesight.session import checkpoint_root, output_root, write_parquet
from coursesight.sources.tables import read_table

CURRICULUM_LENGTH = 10
WANTED_A_TASK = 50_000  # more users take more tasks, not larger ones


def _combinations(items: Column, at_most: int, empty: str) -> Column:
    """All non-empty subsets of an array with up to ``at_most`` items, each in the array's order.

    ``empty`` is the type of the array's items.
    """
    start = F.array(F.array().cast(f"array<{empty}>"))
    every = F.aggregate(items, start, lambda sets, item: F.concat(
        sets, F.transform(F.filter(sets, lambda s: F.size(s) < at_most), lambda s: F.concat(s, F.array(item)))))
    return F.filter(every, lambda s: F.size(s) > 0)


def best_matches(interests: DataFrame, tags: DataFrame, taken: DataFrame, popularity: DataFrame,
                 length: int = CURRICULUM_LENGTH) -> DataFrame:
    """The ``length`` courses per user whose tags weigh most among the user's interests.

    ``interests`` has user_id and an array of (tag, weight); ``tags`` has course_id and
    tag; ``taken`` has the user_id and course_id pairs to leave out; ``popularity``
    has course_id and num_subscribers, which settles ties before the smaller id.

    An index lists the courses of every combination of tags, most popular first.  A
    user looks up each combination of their own tags and reads only the first courses
    of each list: ``length``, and one more for every course they have taken.  A course
    further down shares those tags with enough better ones, so it cannot be among the
    best.  The work grows with the users and what they took, not with users x courses.
    """
    most_tags = len(SLOT_WEIGHTS)
    per_course = tags.groupBy("course_id").agg(F.sort_array(F.collect_set("tag")).alias("tags")).join(popularity, "course_id", "left")
    rank = F.row_number().over(Window.partitionBy("combination").orderBy(F.desc_nulls_last("num_subscribers"), "course_id"))
    users = interests.join(taken.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_taken")), "user_id", "left").withColumn(
        "wanted", F.coalesce("n_taken", F.lit(0)) + length)
    # As a constant, the longest list bounds what each task keeps before the shuffle.
    longest, wanted = (n or 0 for n in users.agg(F.max("wanted"), F.sum("wanted")).first())
    index = (per_course.select("course_id", "num_subscribers", F.explode(_combinations(F.col("tags"), most_tags, "string")).alias("combination"))
             .withColumn("rank", rank).where(F.col("rank") <= longest))

    own = F.sort_array("interests")
    lookups = users.select("user_id", "wanted", F.explode(_combinations(own, most_tags, "struct<tag: string, weight: double>")).alias("own")).select(
        "user_id", "wanted", F.transform("own", lambda i: i["tag"]).alias("combination"),
        F.aggregate("own", F.lit(0.0), lambda total, i: total + i["weight"]).alias("match"))
    found = lookups.join(index, "combination").where("rank <= wanted").select("user_id", "course_id", "match", "num_subscribers")
    # All that concerns a user lies in one task from here on, what they have taken included.
    known = taken.dropna().select("user_id", "course_id", F.lit(None).cast("double").alias("match"), F.lit(None).cast("bigint").alias("num_subscribers"))
    left = (found.withColumn("taken", F.lit(False)).union(known.withColumn("taken", F.lit(True)))
            .repartition(wanted // WANTED_A_TASK + 1, "user_id").groupBy("user_id", "course_id")
            .agg(F.max("match").alias("match"), F.max("num_subscribers").alias("num_subscribers"), F.bool_or("taken").alias("taken"))
            .where(~F.col("taken")))
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(
        F.desc("match"), F.desc_nulls_last("num_subscribers"), "course_id"))
    return left.withColumn("position", position).where(F.col("position") <= length).select("user_id", "position", "course_id", "match")


def curricula(enrolments: DataFrame, tags: DataFrame, courses: DataFrame) -> DataFrame:
    """The curriculum of every ``user_id`` that the enrolments in courses of the international site hold.

    ``tags`` has each course's ``id`` and topword columns; ``courses`` is the catalogue.
    """
    slots = [f"topword{i + 1}" for i in range(len(SLOT_WEIGHTS))]
    weighed = F.array(*[F.struct(F.col(slot).alias("tag"), F.lit(weight).alias("weight")) for slot, weight in zip(slots, SLOT_WEIGHTS)])
    interests = profiles_of(weighted_tags(enrolments, tags)).select(
        "user_id", F.filter(weighed, lambda i: i["tag"].isNotNull()).alias("interests")).checkpoint()
    course_tag = tags.select(F.col("id").alias("course_id"), F.explode(F.array(*slots)).alias("tag")).where("tag is not null")
    taken = enrolments.where("platform = 'udemy'").select("user_id", F.col("lecture_id").alias("course_id")).distinct()
    popularity = courses.groupBy(F.col("id").alias("course_id")).agg(F.max("num_subscribers").alias("num_subscribers"))
    return best_matches(interests, course_tag, taken, popularity)


def user_curriculum(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each international-site user, the ten courses not taken yet that best match their interest tags."""
    out = output_root(spark, data_dir, out_dir)
    checkpoint_root(spark)
    tags = course_tags(spark, data_dir).checkpoint()
    found = curricula(read_table(spark, data_dir, "enrolments"), tags, read_table(spark, data_dir, "courses"))
    return write_parquet(found, f"{out}/user_curriculum")


def curriculum_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many users later took a course that their curriculum of the time would have held.

    Each New Year (UTC) within the enrolments is a cut-off: curricula are built from what came
    before it and compared with what came after, and so are the ten courses with the
    most users until then that the user had not taken.  Courses that nobody had
    taken are not popular.  All years are worked out at once, as users of their own.
    """
    checkpoint_root(spark)
    courses = read_table(spark, data_dir, "courses")
    enrolments = (read_table(spark, data_dir, "enrolments").where("platform = 'udemy'")
                  .withColumn("since", F.year(utc_date("enrolled_at"))))
    last = enrolments.agg(F.max("since")).first()[0]
    # A curriculum changes only with its user's enrolments, and only counts if some follow.  So one is
    # built after each year in which a user enrols, but the last; ``state`` is the first cut-off it holds for.
    active = enrolments.groupBy("user_id").agg(F.sort_array(F.collect_set("since")).alias("active"))
    enrolments = enrolments.join(active, "user_id").checkpoint()
    states = F.transform(F.filter(F.slice("active", 1, F.size("active") - 1), lambda year: year >= F.col("since")), lambda year: year + 1)
    before = (enrolments.where(F.size("active") > 1).withColumn("state", F.explode(states))
              .withColumn("user_id", F.struct("state", "user_id")).drop("active"))
    suggested = (curricula(before, course_tags(spark, data_dir).checkpoint(), courses)
                 .select("user_id.*", "course_id", F.lit(True).alias("suggested")).checkpoint())

    firsts = (enrolments.groupBy("user_id", F.col("lecture_id").alias("course_id"))
              .agg(F.min("since").alias("since"), F.first("active").alias("active")).checkpoint())
    steps = (firsts.where(F.size("active") > 1)
             .withColumn("year", F.explode(F.sequence(F.element_at("active", 1) + 1, F.element_at("active", -1))))
             .select("year", "user_id", "course_id", (F.col("since") < F.col("year")).alias("taken"),
                     (F.array_max(F.filter("active", lambda year: year < F.col("year"))) + 1).alias("state")))
    most_taken = steps.where("taken").groupBy("year", "user_id").count().agg(F.max("count")).first()[0] or 0
    by_users = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("users"), "course_id"))
    # Nobody's ten lie further down than ten and all that the keenest user has taken.
    popular = (firsts.where(F.col("since") < F.lit(last)).groupBy("since", "course_id").agg(F.count(F.lit(1)).alias("users"))
               .join(courses.select(F.col("id").alias("course_id")), "course_id", "left_semi")
               .withColumn("year", F.explode(F.sequence(F.col("since") + 1, F.lit(last))))
               .groupBy("year", "course_id").agg(F.sum("users").alias("users"))
               .withColumn("place", by_users).where(F.col("place") <= most_taken + CURRICULUM_LENGTH).drop("users"))
    passed = F.count_if("taken").over(Window.partitionBy("year", "user_id").orderBy(F.asc_nulls_last("place"), "course_id"))
    outcomes = (steps.join(popular, ["year", "course_id"], "left").withColumn("own_place", F.col("place") - passed).where("not taken")
                .join(suggested, ["state", "user_id", "course_id"], "left")
                .groupBy("year", "user_id", "state").agg(F.bool_or(F.coalesce("suggested", F.lit(False))).alias("hit"),
                                                F.coalesce(F.min("own_place") <= CURRICULUM_LENGTH, F.lit(False)).alias("popular_hit")))
    return (outcomes.join(suggested, ["state", "user_id"], "left_semi").groupBy("year")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if("hit").alias("hits"), F.count_if("popular_hit").alias("popular_hits")))


def next_courses(spark: SparkSession, data_dir: str, out_dir: str | None = None, top: int = 5) -> DataFrame:
    """The courses that a course's learners most often take next, across both sites.

    Repeated enrolments are first reduced to one per user and course, so a path is no
    longer than the catalogues, however often its user enrols.
    """
    enrolments = read_table(spark, data_dir, "enrolments").where(F.col("platform").isNotNull())
    steps = enrolments.groupBy("user_id", "platform", F.col("lecture_id").alias("course_id")).agg(F.min("seq").alias("seq"))
    path = Window.partitionBy("user_id").orderBy("seq", "platform", "course_id")
    follower = F.lead(F.struct(F.col("platform").alias("next_platform"), F.col("course_id").alias("next_course_id"))).over(path)
    moves = (steps.withColumn("next", follower).where(F.col("next").isNotNull())
             .groupBy("platform", "course_id", "next").agg(F.count(F.lit(1)).alias("learners")))
    course = Window.partitionBy("platform", "course_id")
    going_on = moves.groupBy("platform", "course_id").agg(F.sum("learners").alias("all"))
    ranked = moves.withColumn("rank", F.row_number().over(course.orderBy(F.desc("learners"), "next"))).where(F.col("rank") <= top)
    return ranked.join(going_on, ["platform", "course_id"]).select(
        "platform", "course_id", "rank", "next.*", "learners", (F.col("learners") / F.col("all")).alias("share"))
