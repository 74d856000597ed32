"""One session for all tests of the training-data operators; Python workers find the package by its path."""

import os
import pathlib

import pytest

from peilnet.session import build_session

ROOT = str(pathlib.Path(__file__).parents[2])


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
    return build_session("local[4]", shuffle_partitions=4)


@pytest.fixture(scope="session")
def odd(spark):
    """Made-up documents: null, empty and very long texts, repeated rows, ties, and columns named like results."""
    rows = [(1, None), (2, ""), (3, "one two three"), (4, "word " * 40_000), (5, "same text here " * 9), (6, "same text here " * 9),
            (6, "same text here " * 9), (7, "a\tb\n\nc\r\n漢字 é😀 <|x|> \\ end"), (8, "x" * 5000), (None, "no id but text")]
    return spark.createDataFrame([(i, t, 0.5, "s", 1) for i, t in rows],
                                 "doc_id long, text string, score double, ids string, n_words int").repartition(3)
