"""Prepares a training corpus: drops poor, toxic and repeated documents and packs the rest.

Each stage takes (spark, documents, folder of the input tables) and returns a DataFrame, which
is written as Parquet and read again as the next stage's documents. All but the last return
the documents' own columns. A stage first removes the intermediate tables of the one before it,
so that one's result has to be written by then.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import exact_dedup, near_dedup, packing, quality, toxicity
from tillroll.llm.tables import noted, remove, saved
from tillroll.sources.layers import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Intermediate tables that the last stage's result is read from.
_left: list[str] = []


def _stage(function: Stage) -> Stage:
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        _clear(spark)
        with noted() as made:
            result = function(spark, docs, folder)
        _left.extend(made)
        return result

    return run_stage


def _clear(spark: SparkSession) -> None:
    remove(spark, _left)
    _left.clear()


@_stage
def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text statistics are usual for their language and source."""
    return quality.keep_good(docs)


@_stage
def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic, by a model of the labelled ones among them."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


@_stage
def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


@_stage
def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


@_stage
def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return packing.packed(docs, packing.word_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", clean_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", different_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs, before = read_table(spark, folder, "documents"), []
    for _, stage in STAGES:
        result = stage(spark, docs, folder)
        with noted() as written:
            docs = saved(result, "stage")
        remove(spark, before)
        before = written
    _clear(spark)
    return docs
