"""The vectorized stemming UDF: one Arrow batch of distinct words at a time."""

import pandas as pd
from pyspark.sql import functions as F

from labledger.functions.stemming import porter_stem


@F.pandas_udf("string")
def stem_words(words: pd.Series) -> pd.Series:
    return words.map(porter_stem)
