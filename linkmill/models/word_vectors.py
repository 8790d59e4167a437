"""Word embeddings from anchor text: words are similar if they link to the same target domains."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from linkmill.models.neighbours import nearest_neighbours
from linkmill.operators.frames import with_position
from linkmill.operators.skew import find_hot_keys, salted_lookup_join
from linkmill.reports.anchors import anchor_words
from linkmill.storage.workspace import materialize, write_table

# Each ALS block must fit in a single task's memory.
_CELLS_PER_BLOCK = 2_000_000


def learn_word_vectors(links: DataFrame, rank: int = 16) -> DataFrame:
    """Return each anchor ``word`` with its L2-normalised ``vector`` of ``rank`` dimensions.

    Factorises the word-by-target-domain matrix with implicit-feedback ALS, which, unlike
    word2vec, keeps the vocabulary distributed across the cluster.
    """
    terms = cells = materialize(anchor_words(links))
    vocabulary = with_position(terms.select("word").distinct(), ["word"], "user")
    targets = with_position(
        terms.select("target_domain").distinct(), ["target_domain"], "item"
    )
    for id_lookup, key in (vocabulary, "word"), (targets, "target_domain"):
        cells = salted_lookup_join(cells, id_lookup, key, hot=find_hot_keys(terms, key))
    cells = materialize(cells.selectExpr("user", "item", "log1p(tf) AS rating"))
    n_cells = cells.count()
    if not n_cells:
        return vocabulary.selectExpr("word", "array(0D) AS vector")

    # Strong regularisation stops surplus dimensions from overfitting to individual words.
    als = ALS(
        rank=rank, maxIter=6, implicitPrefs=True, alpha=10.0, regParam=1.0, seed=1
    )
    model = als.setNumBlocks(n_cells // _CELLS_PER_BLOCK + 2).fit(cells)
    # An isolated word's factors can shrink to zero, so fall back to a uniform unit vector.
    normalize_sql = f"nvl(try_divide(x, length), sqrt(1 / {rank}))"
    return (
        model.userFactors.toDF("user", "factors")
        .join(vocabulary, "user")
        .selectExpr(
            "*", "aggregate(factors, 0D, (length, x) -> hypot(length, x)) AS length"
        )
        .selectExpr("word", f"transform(factors, x -> {normalize_sql}) AS vector")
    )


def related_words(links: DataFrame, vector_table: str, k: int = 10) -> DataFrame:
    """Save the vectors to ``vector_table`` and return each word's top ``k`` cosine neighbours."""
    vectors = write_table(learn_word_vectors(links), vector_table)
    neighbours = nearest_neighbours(vectors.toDF("name", "vector"), k)
    return neighbours.toDF("word", "rank_no", "related_word", "similarity")
