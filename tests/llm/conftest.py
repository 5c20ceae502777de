import os

import pytest

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Made up for the tests: repeated and odd rows beside ordinary text.
WORDS = "the cat sat on a mat and saw some birds fly over hills while rain fell".split()


def text(start, length=14):
    return " ".join(WORDS[(start + k * (start + 1)) % len(WORDS)] + str(k % 3) for k in range(length))


@pytest.fixture()
def documents(spark):
    rows = [(k, text(k % 7, 12 + k), "en", ("a", "b", "c", None)[k % 4], 0) for k in range(40)]
    rows += [(100, None, "en", "a", None), (101, "", None, None, 0), (102, " \n\t", "fr", "b", 3), (3, rows[3][1], "en", None, 0),
             (None, "null id", "en", "a", 7), (103, "word " * 30_000, "en", "hot", 0), (104, "x" * 50_000, None, "c", 0)]
    return spark.createDataFrame([(*r, "extra") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score string")
