"""Language of a text by prediction by partial matching over bytes.

For each language a tree of byte contexts counts what followed them in sample texts.  A byte's
probability comes from the longest context that has seen it; each context sets aside an escape probability
for what it hasn't seen.  The counts are frozen after learning, and the language with the shortest code for the
whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.byte_contexts import ContextModel
from salesmart.llm.tables import read_table, texts_of


def learn_languages(documents: DataFrame, per_language: int = 200, longest: int = 20_000) -> ContextModel:
    """Learn from ``per_language`` texts of each language.

    The texts are those whose ``doc_id`` has the smallest hash, so the sample is
    the same every time.  Texts of over ``longest`` characters are only taken where a language has too few others.
    Rows without a language or text are not learned from.
    """
    usable = documents.filter(F.col("lang").isNotNull() & (F.char_length("text") > 0))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(
        F.char_length("text") > longest, F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang", place.alias("place")).filter(F.col("place") <= per_language)
    ids = F.broadcast(chosen.select("doc_id").distinct())
    texts: dict[str, list[bytes]] = {}
    for row in usable.select("doc_id", "lang", "text").join(ids, "doc_id", "left_semi").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return ContextModel(texts)


def predict_language(documents: DataFrame, model: ContextModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, judged by its whole text alone.

    ``score`` is the probability of the language given that it is one of those
    learned.  A text that is NULL or has no letter is ``und`` with score 0, and so
    is every text when no language was learned.  Equal texts get equal results,
    an empty table gives an empty result, and columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        contexts = shared.value
        for texts in batches:
            bits = contexts.code_lengths([text.encode() for text in texts])
            least = bits.min(axis=1, keepdims=True)
            yield pd.DataFrame({"lang_pred": np.array(contexts.languages, object)[bits.argmin(axis=1)],
                                "score": 1 / np.exp2(least - bits).sum(axis=1)})

    texts = texts_of(documents)
    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return texts.select("doc_id", unknown.alias("p")).select("doc_id", "p.*")
    found = F.when(F.col("text").rlike(r"\p{L}"), F.col("p")).otherwise(unknown)
    return texts.withColumn("p", predict("text")).select("doc_id", found.alias("p")).select("doc_id", "p.*")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    fold = held_out(4, 2)
    model = learn_languages(documents.filter(~fold))
    return predict_language(documents, model).select("doc_id", fold.alias("held_out"), "lang_pred", "score")
