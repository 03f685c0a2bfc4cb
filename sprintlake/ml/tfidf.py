"""TF-IDF vectorization of the six numeric title features.

Each token has the form ``position:value``, such as ``5:13`` for a title length of 13. Terms are the unigrams
and bigrams of these tokens. Millions of titles can share the same six values (a *pattern*), so terms are
counted and weighted per pattern.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, inline, lit, struct, transform

from sprintlake.ml.features import TITLE_FEATURES, with_title_features
from sprintlake.operators.joins import with_lookups
from sprintlake.session import empty_dataframe
from sprintlake.sources.scratch import materialize

# Maps each term to its inverse document frequency (IDF), in vector index order.
Vocabulary = dict[str, float]

VOCABULARY_SIZE = 100
_TOKENS = [
    f"'{position}:' || pattern.{name}"
    for position, name in enumerate(TITLE_FEATURES, start=1)
]
_BIGRAMS = [
    f"{first} || ' ' || {second}" for first, second in zip(_TOKENS, _TOKENS[1:])
]
_TERMS = f"array({', '.join(_TOKENS + _BIGRAMS)})"


def with_title_pattern(df: DataFrame) -> DataFrame:
    """Add ``pattern``, a struct of the six numeric features of each row's ``title``."""
    return with_title_features(df).select(
        *df.columns, struct(*TITLE_FEATURES).alias("pattern")
    )


def fit_vocabulary(
    patterns: DataFrame, vocab_size: int = VOCABULARY_SIZE
) -> Vocabulary:
    """Return the top ``vocab_size`` terms by document frequency, from each ``pattern`` and its ``documents`` count.

    IDF is smoothed as ln((1 + n) / (1 + df)) + 1, so a term that appears in every document keeps a non-zero weight.
    """
    doc_freqs = (
        patterns.selectExpr(f"explode({_TERMS}) AS term", "documents")
        .groupBy("term")
        .sum("documents")
    )
    top_terms = (
        doc_freqs.toDF("term", "documents")
        .orderBy(desc("documents"), "term")
        .limit(vocab_size)
    )
    term_stats = top_terms.withColumn(
        "total", patterns.agg(F.sum("documents")).scalar()
    )
    return {
        term: math.log((1 + num_docs) / (1 + doc_freq)) + 1
        for term, doc_freq, num_docs in sorted(term_stats.collect())
    }


def with_tfidf_vector(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``features``, the L2-normalized TF-IDF vector of each ``pattern``, with one element per vocabulary term."""
    stages = [
        CountVectorizerModel.from_vocabulary(
            list(vocabulary), inputCol="terms", outputCol="counts"
        ),
        ElementwiseProduct(
            scalingVec=Vectors.dense(list(vocabulary.values())),
            inputCol="counts",
            outputCol="weights",
        ),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    return (
        PipelineModel(stages)
        .transform(df.withColumn("terms", expr(_TERMS)))
        .select(*df.columns, "features")
    )


def title_tfidf(bugs: DataFrame, vocab_size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the non-zero TF-IDF weights of bugs with a non-empty title, one row per bug and term."""
    documents = with_title_pattern(
        bugs.filter(col("title") != "").selectExpr("id AS bug_id", "title")
    )
    patterns = materialize(
        documents.groupBy("pattern").agg(count("*").alias("documents"))
    )
    vocabulary = fit_vocabulary(patterns, vocab_size)
    if not vocabulary:
        return empty_dataframe(
            bugs.sparkSession,
            "bug_id bigint, term string, term_index int, weight double",
        )
    terms = lit(list(vocabulary))
    elements = transform(
        vector_to_array("features"),
        lambda weight, index: struct(
            terms[index].alias("term"),
            index.alias("term_index"),
            weight.alias("weight"),
        ),
    )
    non_zero = F.filter(elements, lambda element: element["weight"] > 0).alias(
        "elements"
    )
    vectors = materialize(
        with_tfidf_vector(patterns, vocabulary).select("pattern", non_zero)
    )
    return with_lookups(documents, {"pattern": vectors}, row_id="bug_id").select(
        "bug_id", inline("elements")
    )
