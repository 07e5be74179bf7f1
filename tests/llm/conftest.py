import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string, block int, h0 string, tokens string"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts of short words, with copies, near copies, shared passages and odd rows: no id, no text,
    white space only, repeated rows, and one very long text."""
    r = random.Random(5)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 5))) for _ in range(400)]
    some = lambda n: [r.choice(words) for _ in range(n)]
    passage = some(30)
    out = [(i, " ".join(some(r.randint(1, 120)))) for i in range(1, 60)]
    out += [(60 + i, " ".join(some(5) + passage + some(5))) for i in range(6)]
    base = some(90)
    out += [(70 + i, " ".join(base[: 9 * i] + ["zz"] + base[9 * i + 1 :])) for i in range(9)]
    out += [(80 + i, "Same  text\twith\nspace") for i in range(5)] + [(90, "same text with space"), (91, "Same text with space")]
    out += [(100, None), (101, ""), (102, " \n\t"), (103, None), (None, "no id here"), (None, None), (104, "x"), (104, "x")]
    out += [(105, " ".join(some(30_000))), (106, " ".join(base * 3))]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "en", "s", 1, 7, "r", 3, "h", "t") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("false")
