"""Keywords: candidates per course, TF-IDF tags, vocabularies and token counts.

English candidates are the lower-cased, stop-word-free tokens of title and
headline; Korean candidates are the nouns (by morpheme tagging) and all-letter
words of both.  Tags put topic-dictionary terms first, then the candidates by
smoothed, normalised TF-IDF over the candidate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursesight.functions.text import (
    english_stop_words, keep_script_chars, letters_only, lower_tokens,
    read_list_column, remove_stop_words, terms, whitespace_words,
)
from coursesight.operators.lookup import scalar_value
from coursesight.operators.morphology import CONTENT_TAGS, NOUN_TAGS, MorphemeDictionary
from coursesight.operators.tfidf import document_terms, l2_normalise, with_idf
from coursesight.session import checkpoint_root, output_root, spread, write_parquet
from coursesight.sources.csv import read_csv, write_csv
from coursesight.sources.tables import read_table

# Characters deleted from English candidate keywords: ASCII digits, '&', '-',
# '(', ')' and the Arabic block U+0600-U+06FF.
KEYWORD_JUNK = r"[0-9&\-()\x{0600}-\x{06FF}]"
TOP_N = 5


# ---------------------------------------------------------------- candidates

def per_course_tokens(rows: DataFrame, tokens: str) -> DataFrame:
    """Concatenate a course's token lists over its rows by (category, subcategory),
    keeping first occurrences; courses left without a token get no row."""
    grouped = rows.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("category", "subcategory", F.col(tokens).alias("t"))))
        .alias("rows"))
    merged = F.array_distinct(F.flatten(F.transform("rows", lambda r: r["t"])))
    return grouped.select("id", merged.alias("keywords")).where(F.size("keywords") > 0)


def english_candidates(courses: DataFrame) -> DataFrame:
    english = courses.where(F.col("language") == "English")
    text = F.concat_ws(" ", "title", "headline")
    rows = english.select("id", "category", "subcategory",
                          remove_stop_words(lower_tokens(text)).alias("tokens"))
    return per_course_tokens(rows, "tokens")


def korean_candidates(courses: DataFrame, morphemes: MorphemeDictionary) -> DataFrame:
    korean = courses.where(F.col("language") == "Korean")

    def field_tokens(field: str) -> Column:
        nouns = F.transform(f"{field}_nouns", lambda t: t["surface"])
        words = F.filter(whitespace_words(field), lambda w: letters_only(w))
        return F.concat(nouns, words)

    rows = morphemes.with_tagged(korean.select("id", "category", "subcategory", "title", "headline"),
                                 {"title_nouns": ("title", NOUN_TAGS), "headline_nouns": ("headline", NOUN_TAGS)})
    rows = rows.withColumn("tokens", F.concat(field_tokens("title"), field_tokens("headline")))
    return per_course_tokens(rows, "tokens")


def english_keyword_candidates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Candidate keywords of every English course; written as a table."""
    out = output_root(spark, data_dir, out_dir)
    return write_parquet(english_candidates(read_table(spark, data_dir, "courses")),
                         f"{out}/english_keyword_candidates")


def korean_keyword_candidates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Candidate keywords (nouns and all-letter words) of every Korean course."""
    morphemes = MorphemeDictionary.from_table(read_table(spark, data_dir, "morphemes"))
    return korean_candidates(read_table(spark, data_dir, "courses"), morphemes)


# ---------------------------------------------------------------- tags

def clean_english(keywords) -> Column:
    cleaned = F.transform(keywords, lambda k: F.trim(F.regexp_replace(k, KEYWORD_JUNK, "")))
    return F.array_distinct(F.filter(cleaned, lambda k: k != ""))


def clean_korean(keywords) -> Column:
    return F.array_distinct(F.filter(F.transform(keywords, lambda k: F.trim(k)), lambda k: k != ""))


def candidate_weights(docs: DataFrame) -> DataFrame:
    """(id, term, weight): smoothed, L2-normalised TF-IDF of the cleaned candidate documents."""
    n_docs = scalar_value(docs, F.count(F.lit(1)))
    rows = docs.select("id", terms(F.array_join("keywords", " ")).alias("terms"))
    weighted = with_idf(document_terms(rows, ["id"], "terms"), n_docs, smooth=True)
    return l2_normalise(weighted, ["id"]).select("id", "term", "weight")


def pick_tags(docs: DataFrame, weights: DataFrame, dictionary: DataFrame, n: int = TOP_N) -> DataFrame:
    """Dictionary terms first (in keyword order), then by TF-IDF score descending.

    A keyword's score is its own document's weight for the keyword exactly as
    written (0 when that is not a term).  Returns id, topword1..topword{n}.
    """
    kw = docs.select("id", F.posexplode("keywords").alias("pos", "keyword"))
    scored = (kw.join(weights.withColumnRenamed("term", "keyword"), ["id", "keyword"], "left")
              .join(dictionary.select(F.col("term").alias("keyword"),
                                                        F.lit(True).alias("in_dict")).distinct(),
                    "keyword", "left"))
    in_dict = F.coalesce("in_dict", F.lit(False))
    order = F.struct(
        (~in_dict).alias("a"),
        F.when(in_dict, F.lit(0.0)).otherwise(-F.round(F.coalesce("weight", F.lit(0.0)), 6)).alias("b"),
        F.col("pos").alias("c"), F.col("keyword").alias("k"))
    ranked = scored.groupBy("id").agg(F.sort_array(F.collect_list(order)).alias("r"))
    picked = docs.select("id").join(ranked, "id", "left")
    return picked.select("id", *[F.get(F.col("r"), i)["k"].alias(f"topword{i + 1}") for i in range(n)])


def english_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    cand = english_candidates(read_table(spark, data_dir, "courses"))
    return cand.select("id", clean_english("keywords").alias("keywords"))


def korean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    morphemes = MorphemeDictionary.from_table(read_table(spark, data_dir, "morphemes"))
    cand = korean_candidates(read_table(spark, data_dir, "courses"), morphemes)
    return cand.select("id", clean_korean("keywords").alias("keywords"))


def topic_terms(spark: SparkSession, data_dir: str, language: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_terms").where(F.col("language") == language).select("term")


def english_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five tags per English course; writes nothing."""
    docs = english_documents(spark, data_dir)
    return pick_tags(docs, candidate_weights(docs), topic_terms(spark, data_dir, "en"))


def course_tags_en(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five tags per English course; written as a table and as CSV with a header."""
    out = output_root(spark, data_dir, out_dir)
    tags = write_parquet(english_tags(spark, data_dir), f"{out}/course_tags_en")
    write_csv(tags, f"{out}/course_tags_en_csv")
    return tags


def korean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five tags per Korean course; writes nothing."""
    docs = korean_documents(spark, data_dir)
    return pick_tags(docs, candidate_weights(docs), topic_terms(spark, data_dir, "ko"))


def course_tags_ko(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five tags per Korean course; written as UTF-8 CSV with a byte-order mark."""
    out = output_root(spark, data_dir, out_dir)
    tags = write_parquet(korean_tags(spark, data_dir), f"{out}/course_tags_ko")
    write_csv(tags, f"{out}/course_tags_ko_csv", bom=True)
    return tags


def tags_from_keyword_file(spark: SparkSession, path: str, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five tags per English course from a saved keyword file instead of the catalogue.

    The CSV file or folder at ``path`` has a course ``id`` and its ``keywords`` as the
    text of a Python list.  Rows whose text is no such list go to a quarantine table.
    The tags are written as a table and as CSV with a header.
    """
    out = output_root(spark, data_dir, out_dir)
    checkpoint_root(spark)
    rows = read_csv(spark, path, "id bigint, keywords string").withColumn("found", read_list_column("keywords")).checkpoint()
    write_parquet(rows.where("found is null").drop("found"), f"{out}/quarantine_keyword_file")
    docs = rows.where("found is not null").select("id", clean_english("found").alias("keywords"))
    tags = write_parquet(pick_tags(docs, candidate_weights(docs), topic_terms(spark, data_dir, "en")), f"{out}/tags_from_keyword_file")
    write_csv(tags, f"{out}/tags_from_keyword_file_csv")
    return tags


def noun_stems(keywords: DataFrame, morphemes: MorphemeDictionary) -> DataFrame:
    """Each course's keywords reduced to the noun they start with, others dropped.

    A keyword is replaced by its longest dictionary morpheme, if that is a noun of any
    kind, so a noun counts once whatever particles follow it.  Courses without a noun drop out.
    """
    stems = F.transform(F.filter(morphemes.tag_words("keywords"), lambda m: m["tag"].startswith("N")), lambda m: m["surface"])
    return keywords.select("id", F.array_distinct(stems).alias("keywords")).where(F.size("keywords") > 0)


def course_noun_tags_ko(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five tags per Korean course from noun stems only; written as a table and as CSV with a header."""
    out = output_root(spark, data_dir, out_dir)
    morphemes = MorphemeDictionary.from_table(read_table(spark, data_dir, "morphemes"))
    docs = noun_stems(korean_candidates(read_table(spark, data_dir, "courses"), morphemes), morphemes)
    docs = docs.select("id", clean_korean("keywords").alias("keywords"))
    tags = write_parquet(pick_tags(docs, candidate_weights(docs), topic_terms(spark, data_dir, "ko")), f"{out}/course_noun_tags_ko")
    write_csv(tags, f"{out}/course_noun_tags_ko_csv", bom=True)
    return tags


def candidate_tfidf(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Smoothed, normalised TF-IDF of every term of every English course's candidates."""
    return candidate_weights(english_documents(spark, data_dir))


# ---------------------------------------------------------------- field keywords

def field_keywords_of(rows: DataFrame, field_tokens: str, vocab_size: int = 100,
                      threshold: float = 1.5) -> DataFrame:
    """Per row (``row_id``): vocabulary terms of one field whose plain TF-IDF reaches ``threshold``."""
    n_docs = scalar_value(rows, F.count(F.lit(1)))
    doc_terms = document_terms(rows, ["row_id"], field_tokens)
    vocab = (doc_terms.groupBy("term").agg(F.sum("tf").alias("total"))
             .orderBy(F.col("total").desc(), F.col("term").asc()).limit(vocab_size))
    vocab = vocab.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total").desc(), F.col("term").asc())))
    in_vocab = doc_terms.join(F.broadcast(vocab.select("term", "rank")), "term")
    weighted = with_idf(in_vocab, n_docs, smooth=False)
    kept = weighted.where(F.round("weight", 6) >= threshold)
    return kept.groupBy("row_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct((-F.col("weight")).alias("w"), "rank", "term"))),
                    lambda x: x["term"]).alias("keywords"))


def field_keywords(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Title and headline terms of each Korean course whose TF-IDF reaches 1.5, best first.

    Written as CSV with the lists joined by commas.
    """
    out = output_root(spark, data_dir, out_dir)
    morphemes = MorphemeDictionary.from_table(read_table(spark, data_dir, "morphemes"))
    courses = (read_table(spark, data_dir, "courses").where(F.col("language") == "Korean")
               .select("id", "title", "headline").distinct()
               .withColumn("row_id", F.monotonically_increasing_id()))
    rows = morphemes.with_tagged(courses, {"title_tokens": ("title", CONTENT_TAGS),
                                           "headline_tokens": ("headline", CONTENT_TAGS)})
    rows = rows.withColumns({c: F.transform(c, lambda t: t["surface"])
                             for c in ("title_tokens", "headline_tokens")})
    rows = write_parquet(rows.select("row_id", "id", "title_tokens", "headline_tokens"),
                         f"{out}/field_keyword_rows")
    title = field_keywords_of(rows.select("row_id", "title_tokens"), "title_tokens")
    headline = field_keywords_of(rows.select("row_id", "headline_tokens"), "headline_tokens")
    empty = F.array().cast("array<string>")
    result = (rows.select("row_id", "id")
              .join(title.withColumnRenamed("keywords", "title_keywords"), "row_id", "left")
              .join(headline.withColumnRenamed("keywords", "headline_keywords"), "row_id", "left")
              .select("id", F.coalesce("title_keywords", empty).alias("title_keywords"),
                      F.coalesce("headline_keywords", empty).alias("headline_keywords")))
    result = write_parquet(result, f"{out}/field_keywords")
    write_csv(result, f"{out}/field_keywords_csv")
    return result


# ---------------------------------------------------------------- vocabularies and counts

def title_vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     size: int = 100) -> DataFrame:
    """The ``size`` most frequent title terms with total and document counts."""
    docs = (read_table(spark, data_dir, "courses").select("id", "title").distinct()
            .select(lower_tokens("title").alias("tokens")))
    counts = (document_terms(docs, [], "tokens").groupBy("term")
              .agg(F.sum("tf").alias("total_count"), F.count(F.lit(1)).alias("doc_count")))
    top = counts.orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(size)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_count").desc(), F.col("term").asc())).cast("int"))
    return ranked.select("term", "rank", "total_count", "doc_count")


def course_review_tokens_of(reviews: DataFrame, tokens: Column) -> DataFrame:
    """Occurrences of each token per course."""
    return (spread(reviews).select("course_id", F.explode(tokens).alias("token"))
            .groupBy("course_id", "token").agg(F.count(F.lit(1)).alias("count")))


def course_review_tokens(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of each lower-cased, non-stop-word token per course."""
    return course_review_tokens_of(read_table(spark, data_dir, "course_reviews"), remove_stop_words(lower_tokens("comment")))


def hashed_review_terms(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        buckets: int = 10_000) -> DataFrame:
    """Per course, term counts hashed into ``buckets`` buckets (MurmurHash3, seed 42).

    Spark ML's ``HashingTF`` hashes and counts each review's tokens, so that only buckets,
    not words, are held and shuffled to add up a course's counts.
    """
    from pyspark.ml.feature import HashingTF

    reviews = spread(read_table(spark, data_dir, "course_reviews").select("course_id", "comment"))
    hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(
        reviews.select("course_id", lower_tokens("comment").alias("tokens")))
    tf = F.unwrap_udt("tf")
    counts = hashed.select("course_id", F.explode(F.arrays_zip(tf["indices"].alias("bucket"), tf["values"].alias("n"))).alias("c"))
    return (counts.groupBy("course_id", F.col("c.bucket").alias("bucket"))
            .agg(F.sum(F.col("c.n").cast("long")).alias("term_count")))


def skill_word_frequencies(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           top: int = 200) -> DataFrame:
    """The ``top`` most frequent words of the lecture skills lists, scaled by the top count."""
    lectures = read_table(spark, data_dir, "lectures")
    text = F.lower(keep_script_chars(F.coalesce("skills", F.lit(""))))
    words = F.regexp_extract_all(text, F.lit(r"[a-z0-9\x{AC00}-\x{D7A3}]{2,}"), 0)
    exploded = lectures.select(F.explode(words).alias("word"))
    exploded = exploded.where(~F.col("word").isin(list(english_stop_words())))
    counts = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    best = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(top)
    return best.withColumn("frequency", F.col("count") / F.max("count").over(Window.partitionBy()))


def tag_review_morphemes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct review word with its longest dictionary morpheme and occurrences."""
    morphemes = MorphemeDictionary.from_table(read_table(spark, data_dir, "morphemes"))
    reviews = read_table(spark, data_dir, "lecture_reviews")
    words = (reviews.select(F.explode(whitespace_words("comment")).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))
    return morphemes.tag_vocabulary(words).select("word", "surface", "tag", "occurrences")


def lecture_tagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lecture_id, tagged): content words with their tags for every review row."""
    morphemes = MorphemeDictionary.from_table(read_table(spark, data_dir, "morphemes"))
    reviews = spread(read_table(spark, data_dir, "lecture_reviews").select("lecture_id", "comment"))
    tagged = morphemes.with_tagged(reviews, {"tagged": ("comment", CONTENT_TAGS)})
    return tagged.select("lecture_id", "tagged")


def lecture_content_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of each content word (with its tag) per lecture."""
    rows = lecture_tagged_tokens(spark, data_dir).where(F.col("lecture_id").isNotNull())
    toks = rows.select("lecture_id", F.explode("tagged").alias("t"))
    return (toks.groupBy("lecture_id", F.col("t.surface").alias("token"), F.col("t.tag").alias("tag"))
            .agg(F.count(F.lit(1)).alias("count")))


def lecture_review_terms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each word of a lecture's reviews with its highest TF-IDF over those reviews.

    Every review row is a document.  Written sorted by lecture and value.
    """
    out = output_root(spark, data_dir, out_dir)
    rows = lecture_tagged_tokens(spark, data_dir).where(F.col("lecture_id").isNotNull())
    docs = rows.select("lecture_id", F.transform("tagged", lambda t: t["surface"]).alias("tokens"))
    n_docs = scalar_value(docs, F.count(F.lit(1)))
    weighted = with_idf(document_terms(docs, ["lecture_id"], "tokens"), n_docs, smooth=False)
    best = (weighted.groupBy("lecture_id", F.col("term").alias("word"))
            .agg(F.max("weight").alias("tfidf_value")).where(F.col("tfidf_value").isNotNull()))
    ordered = best.orderBy(F.col("lecture_id").asc(), F.col("tfidf_value").desc(), F.col("word").asc())
    return write_parquet(ordered, f"{out}/lecture_review_terms")
