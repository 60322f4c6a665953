"""Merkle fingerprints of texts: equal roots mean equal texts, differing branches locate edits.

A text's sections are parted by blank lines and their paragraphs by line breaks.
A paragraph's hash covers its text, a section's the full hashes of its
paragraphs, and the root those of all sections.  So an edit changes the nodes above
it and leaves the other paragraphs as they were.  Paragraph hashes are shortened only where
the fingerprint stores them.  Beside each stand short hashes of its pieces, cut from
its start on, which tell how much of two texts is alike.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.llm.tables import corpus_table

PIECE_CHARS = 16
#: Hexadecimal digits of a hash tell its level in a fingerprint.
_PIECE, _PARAGRAPH, _SECTION, _ROOT = 8, 16, 32, 64


def fingerprint(text: Column) -> Column:
    """The tree as a string: root/section:paragraph,piece,piece;paragraph,piece/section:...; null counts as empty."""
    def paragraph(words: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(words, F.lit("(?s).{1,%d}" % PIECE_CHARS), F.lit(0)),
                             lambda piece: F.right(F.lpad(F.hex(F.xxhash64(piece)), 16, "0"), F.lit(_PIECE)))
        return F.concat_ws(",", F.left(F.md5(words), F.lit(_PARAGRAPH)), F.nullif(F.array_join(pieces, ","), F.lit("")))

    def section_hash(lines: Column) -> Column:
        return F.md5(F.array_join(F.transform(F.split(lines, "\n"), lambda words: F.md5(words)), ""))

    def section(lines: Column) -> Column:
        return F.concat_ws(":", section_hash(lines), F.array_join(F.transform(F.split(lines, "\n"), paragraph), ";"))

    sections = F.split(F.coalesce(text, F.lit("")), "\n\n")
    root = F.sha2(F.array_join(F.transform(sections, section_hash), ""), 256)
    return F.concat_ws("/", root, F.array_join(F.transform(sections, section), "/"))


def pieces(tree: Column) -> Column:
    """Distinct piece hashes of a fingerprint."""
    return F.array_distinct(F.filter(F.split(tree, "[/:;,]"), lambda node: F.length(node) == _PIECE))


def likeness(one: Column, other: Column) -> Column:
    """Share of pieces that two arrays of distinct piece hashes have in common, from 0 to 1; 1 for two empty ones."""
    both = F.size(one) + F.size(other)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, other)) / both)


def differing_paragraphs(one: Column, other: Column) -> Column:
    """Paragraph hashes of the first fingerprint which the second has not; empty when the roots are equal."""
    def paragraphs(tree: Column) -> Column:
        return F.filter(F.split(tree, "[/:;,]"), lambda node: F.length(node) == _PARAGRAPH)

    same = F.left(one, F.lit(_ROOT)) == F.left(other, F.lit(_ROOT))
    return F.when(same, F.array().cast("array<string>")).otherwise(F.array_except(paragraphs(one), paragraphs(other)))


def _range_of(value: Column, bounds: list) -> Column:
    """How many of the ascending bounds are not above ``value``, by bisection; 0 for null."""
    if not bounds:
        return F.lit(0)
    limits = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        (at + step <= len(bounds)) & (F.element_at(limits, F.least(at + step, F.lit(len(bounds)))) <= value), step).otherwise(0))


def with_next_text(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, text, next_text) of every document in ascending order of keys; the first follows the last.

    Null texts count as empty, null keys come first, equal keys are ordered by
    text.  Documents are dealt into ranges of keys, one for each shuffle
    partition; a range's last document is followed by the next range's first,
    and those few first documents are looked up by their keys.
    """
    docs = docs.select(F.col(key_col).alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min("key"), F.percentile_approx("key", [k / ranges for k in range(1, ranges)] or [0.5], 100 * ranges),
                     F.count_if(F.col("key").isNull())).first()
    bounds = sorted({b for b in [found[0], *(found[1] or [])] if b is not None})
    used = [0] * bool(found[2]) + list(range(1, len(bounds) + 1))
    after = F.create_map(*[F.lit(x) for at, before in zip(used, used[-1:] + used[:-1]) for x in (at, before)]) \
        if used else F.create_map(F.lit(0), F.lit(0))
    docs = docs.withColumn("range", _range_of(F.col("key"), bounds))
    first = docs.where(F.col("key").isNull() | F.col("key").isin(bounds)).groupBy("range").agg(F.min("text").alias("first_text"))
    first = first.select(after[F.col("range")].alias("range"), "first_text")
    following = F.lead("text").over(Window.partitionBy("range").orderBy("key", "text"))
    return (docs.withColumn("following", following).join(first, "range", "left")
            .select("key", "text", F.coalesce("following", "first_text").alias("next_text")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edit of each, whose second half is the next document's beginning."""
    size, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", size - half), F.left("next_text", half))
    trees = (with_next_text(corpus_table(spark, tables_dir, "documents"))
             .select("key", "text", "next_text", F.when(half > 0, edited).otherwise(F.col("text")).alias("edited"))
             .select("key", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                     fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
                     fingerprint(F.col("next_text")).alias("next_fingerprint"))
             .select("*", pieces(F.col("fingerprint")).alias("own"), pieces(F.col("edited_fingerprint")).alias("of_edited"),
                     pieces(F.col("next_fingerprint")).alias("of_next")))
    return trees.select(F.col("key").alias("doc_id"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        likeness(F.col("own"), F.col("of_edited")).alias("near_edited"),
                        likeness(F.col("own"), F.col("of_next")).alias("near_next"))
