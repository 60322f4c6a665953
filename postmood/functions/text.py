"""Text features as the classifier sees them.

Tokenising and hashing are Spark ML transformers (JVM-side, no Python per
row): ``Tokenizer`` lower-cases and splits at every Java whitespace character
(space, tab, line feed, vertical tab, form feed, carriage return), and
``HashingTF`` maps each token to one of 262,144 buckets with MurmurHash3
(x86, 32-bit, seed 42) of its UTF-8 bytes, counting repeats.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of hashed buckets of the sentiment model's feature space.
NUM_BUCKETS = 262144

#: Storage layout of a Spark ML vector (the VectorUDT's SQL type).
_VECTOR_LAYOUT = "type tinyint, size int, indices array<int>, values array<double>"


def tokenizer(input_col: str = "sentence", output_col: str = "words") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def hashing_tf(input_col: str = "words", output_col: str = "features",
               num_features: int = NUM_BUCKETS) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features,
                     binary=False)


def tokenize(df: DataFrame, text_col: str, output_col: str = "tokens") -> DataFrame:
    """Add the token array of a non-null text column.

    Rows with null text must be filtered first; the tokenizer rejects null.
    """
    return tokenizer(text_col, output_col).transform(df)


def sparse_entries(vector: Column) -> Column:
    """The (indices, values) of a sparse ML vector as a struct of two arrays.

    The vector is written in its storage layout and read back as plain arrays,
    all inside the JVM; a dense copy of the 262,144 buckets is never built.
    """
    wrapped = F.to_json(F.struct(vector.alias("v")))
    return F.from_json(wrapped, f"v struct<{_VECTOR_LAYOUT}>").getField("v")


def term_counts(df: DataFrame, tokens_col: str = "tokens", buckets_col: str = "buckets",
                counts_col: str = "counts", num_features: int = NUM_BUCKETS) -> DataFrame:
    """Add ascending distinct buckets and their term counts for a token array."""
    hashed = hashing_tf(tokens_col, "_tf", num_features).transform(df)
    entries = sparse_entries(F.col("_tf"))
    return (hashed
            .withColumn(buckets_col, entries.getField("indices"))
            .withColumn(counts_col, entries.getField("values"))
            .drop("_tf"))


def token_bucket(df: DataFrame, token_col: str = "token", bucket_col: str = "bucket",
                 num_features: int = NUM_BUCKETS) -> DataFrame:
    """Add the hashed bucket of a single token column."""
    staged = df.withColumn("_one", F.array(F.col(token_col)))
    hashed = hashing_tf("_one", "_tf", num_features).transform(staged)
    return (hashed.withColumn(bucket_col, F.element_at(sparse_entries(F.col("_tf")).getField("indices"), 1))
            .drop("_one", "_tf"))
