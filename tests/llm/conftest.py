import random

import pytest

COLUMNS = "doc_id long, text string, n_chars int, n_words string, spans int, row int, keys int"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: words from a small vocabulary, near copies, repeated lines."""
    pick = random.Random(3)
    vocabulary = ["alpha", "Beta", "gamma,", "délta", "ε", "Zeta#", "eta", "THETA", "iota.", "kappa", "1", "日本"]
    base = [pick.choice(vocabulary) + str(pick.randrange(60)) for _ in range(120)]
    shared = "\tThis line is long enough to count and stands in many documents  "
    out = [None, "", " \n\t", "one", "one two", "x" * 30_000, "\n".join([shared] * 3), shared.upper()]
    for k in range(40):
        words = [w if pick.random() > 0.01 * (k % 4) else pick.choice(vocabulary) for w in base]
        out.append(" ".join(words[:60]) + "\n" + " ".join(words[60:]) + ("\n" + shared if k % 3 == 0 else ""))
        out.append(" ".join(pick.choice(vocabulary) for _ in range(pick.randrange(1, 80))))
    return out + out[8:12]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns whose names operators use too."""
    rows = [(k, t, len(t or ""), "a", 1, 2, 3) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="session")
def unkeyed(spark):
    """Repeated rows, a repeated doc_id and rows without one."""
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (None, "a b c"), (None, None), (None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
