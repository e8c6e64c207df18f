"""Dictionary-driven morpheme tagging: each word becomes its longest known prefix.

A whitespace word is tagged with the longest prefix that is a ``surface`` of the
morpheme dictionary, and carries that surface's tag.  Words with no matching
prefix are dropped.

The dictionary is a fixed table.  It is compiled into one constant, so words
are tagged row-locally, in batches and streams alike: no join and no shuffle,
whatever the size of the corpus or the dictionary.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursesight.functions.text import col_of, whitespace_words
from coursesight.operators.lookup import constant_lookup

# Tags kept as content words: common noun, adverb, verb, foreign word, adjective.
CONTENT_TAGS = ("NNG", "MAG", "VV", "SL", "VA")
# Tags kept as keyword nouns: common noun and pronoun.
NOUN_TAGS = ("NNG", "NP")


@dataclass(frozen=True)
class MorphemeDictionary:
    """A morpheme dictionary compiled into a constant that all tasks can read.

    Only prefixes up to the longest surface are looked up.  A surface that is listed
    with several tags has the first of them in alphabetical order.
    """

    morpheme: Callable[[Column], Column]   # from a prefix to its struct<surface, tag>, or NULL
    max_length: int

    @classmethod
    def from_table(cls, morphemes: DataFrame) -> "MorphemeDictionary":
        entries = morphemes.where(F.col("surface").isNotNull() & (F.col("surface") != ""))
        rows = entries.groupBy("surface").agg(F.min("tag").alias("tag")).collect()
        return cls(
            morpheme=constant_lookup({r["surface"]: r.asDict() for r in rows}, "struct<surface:string,tag:string>"),
            max_length=max((len(r["surface"]) for r in rows), default=0),
        )

    def with_tagged(self, df: DataFrame, columns: dict[str, tuple[str, tuple | None]]) -> DataFrame:
        """Add, for each ``out -> (text column, tags)``, an array<struct<surface, tag>> of
        the words of the text whose longest prefix carries one of ``tags`` (any tag
        when None), in order."""
        exprs = {}
        for out, (text, tags) in columns.items():
            tagged = self.tag_text(text)
            exprs[out] = tagged if tags is None else F.filter(tagged, _tag_in(tags))
        return df.withColumns(exprs)

    def tag_vocabulary(self, words: DataFrame, word: str = "word") -> DataFrame:
        """``words`` (distinct in ``word``) plus surface and tag of each word's longest
        dictionary prefix; NULL when nothing matches."""
        tagged = words.withColumn("__m", self.longest_prefix(word))
        return tagged.select(*words.columns, F.col("__m.surface").alias("surface"),
                             F.col("__m.tag").alias("tag"))

    def longest_prefix(self, word) -> Column:
        """struct<surface, tag> of the longest dictionary prefix of ``word``, or NULL."""
        w = col_of(word)
        top = F.least(F.length(w), F.lit(self.max_length))
        prefixes = F.transform(F.sequence(top, F.lit(1), F.lit(-1)), lambda i: F.substring(w, 1, i))
        found = F.filter(F.transform(prefixes, self.morpheme), lambda m: m.isNotNull())
        return F.when(top > 0, F.get(found, 0))

    def tag_words(self, words) -> Column:
        """array<struct<surface, tag>> of the words' longest prefixes; unmatched words dropped."""
        tagged = F.transform(col_of(words), lambda w: self.longest_prefix(w))
        return F.filter(tagged, lambda t: t.isNotNull())

    def tag_text(self, text) -> Column:
        """Tag the white-space words of ``text``; NULL text gives an empty array."""
        return self.tag_words(whitespace_words(text))

    def content_tokens(self, text, tags=CONTENT_TAGS) -> Column:
        """Surfaces of the words of ``text`` whose tag is one of ``tags``, in order."""
        tagged = F.filter(self.tag_text(text), lambda t: t["tag"].isin(list(tags)))
        return F.transform(tagged, lambda t: t["surface"])


def _tag_in(tags):
    keep = list(tags)
    return lambda t: t["tag"].isin(keep)
