"""Training a linear token-weight model on the labels of a slower one.

The student is a multinomial logistic regression over token counts, fitted by Spark ML.  Its
coefficients are the token weights of ``clasp.operators.model``, so it labels text on that fast path.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clasp.functions.tokens import kept_tokens
from clasp.operators.model import LinearModel
from clasp.session import written_table

#: Weights are rounded to this step: sums of such numbers are exact, so the order of tokens never tips a label.
STEP = 1 / 4096


def train_student(
    labelled: DataFrame, labels: list[str], label_col: str = "label", text_col: str = "text", max_tokens: int = 512,
    vocabulary: int = 100_000, regularisation: float = 0.001, iterations: int = 100,
) -> LinearModel:
    """A token-weight model that imitates ``label_col``, one of ``labels``.

    Only the ``vocabulary`` most frequent tokens get weights, which bounds the model and what the
    fit keeps on the driver.  Rows without a text or label teach nothing.  Without any row, all
    weights are absent and every text gets the first label.
    """
    spark = labelled.sparkSession
    index = F.array_position(F.array(*map(F.lit, labels)), F.col(label_col)) - 1
    rows = written_table(labelled.select(index.cast("double").alias("label"), kept_tokens(text_col, max_tokens).alias("tokens"))
                         .where("label >= 0 AND size(tokens) > 0"), "student-tokens")
    found = []
    if not rows.isEmpty():
        counter = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=vocabulary).fit(rows)
        fit = LogisticRegression(family="multinomial", fitIntercept=False, standardization=False,
                                 regParam=regularisation, maxIter=iterations).fit(counter.transform(rows))
        # Classes after the last one seen have no coefficients.
        found = [(token, c, round(float(w) / STEP) * STEP)
                 for c, row in enumerate(fit.coefficientMatrix.toArray()) for token, w in zip(counter.vocabulary, row)]
    weights = written_table(spark.createDataFrame(found, "token STRING, class_index INT, weight DOUBLE"), "student-weights")
    return LinearModel(0, "student", list(labels), max_tokens, weights, len(found))
