"""Encode word lists as feature vectors."""

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame

# Maximum length of a Spark vector.
_MAX_VOCAB_SIZE = 2**31 - 1


def fit_multi_hot_encoder(df: DataFrame, input_col: str) -> CountVectorizerModel:
    """Fit an encoder that maps a column of word lists to sparse multi-hot ``features``."""
    encoder = CountVectorizer(inputCol=input_col, outputCol="features", binary=True)
    return encoder.setVocabSize(_MAX_VOCAB_SIZE).fit(df)
