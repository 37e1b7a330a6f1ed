"""Prepare a document corpus for training: filter, de-duplicate, decontaminate and tokenise.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns the documents it
keeps with their columns unchanged; the last returns their token ids. ``run`` applies them to the ``documents``
table of a corpus folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprice.llm.bpe import encode_stage
from tabprice.llm.contamination import drop_leaked
from tabprice.llm.corpus import read_corpus
from tabprice.llm.language import drop_unidentified
from tabprice.llm.near_copies import keep_one_of_each
from tabprice.llm.toxicity import drop_toxic
from tabprice.sources.tables import new_run_folder, write_table

STAGES = [
    ("language", drop_unidentified),
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_each),
    ("contamination", drop_leaked),
    ("tokens", encode_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the whole ``documents`` table; each result is written and read again."""
    folder = new_run_folder(spark, "corpus")
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
