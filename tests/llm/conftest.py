import os

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts made up for these tests: empty, null, long, repeated and near-equal ones, and
    columns that carry the operators' own names."""
    base = " ".join(f"w{i % 97}x{i * i % 89}" for i in range(400))
    passage = " ".join(f"passage{i}" for i in range(60))
    rows = [
        (1, base), (2, base), (3, base.replace("w5x25", "changed", 1)), (4, base[:1200] + " tail"),
        (5, None), (6, ""), (7, " \n\t "), (8, "one two"), (9, "One TWO"), (10, "short\n" + passage + "\nend"),
        (11, passage + "\nother end"), (12, "a" * 5000), (13, "spam eggs " * 3000), (14, "é ü ñ — “quoted” 漢字 " * 40),
        (15, "x\n" * 300), (16, "Released under the MIT License, or Apache License 2.0; cc by cc by"),
        (None, "nameless text with some words in it"), (None, None), (18, "x\n" * 300), (18, "x\n" * 300),
        (19, " " * 70000 + "end"), (20, "tab\tand\x0bfeed\x0c $%& <b> | # *"),
    ]
    df = spark.createDataFrame([(i, t, 1, "k", 0) for i, t in rows],
                               "doc_id bigint, text string, n_words int, kept string, Score int")
    return df.repartition(3), rows


@pytest.fixture(scope="session")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
