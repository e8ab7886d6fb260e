"""Small document tables with odd rows, made up for the tests."""

import random

DOCS = "doc_id long, text string, extra string, n_chars string"
WORDS = "alpha beta gamma delta omega river stone cloud ember frost".split()


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))


def documents() -> list[tuple]:
    shared, base = sentence(1, 30), sentence(2, 80)
    near = base.split()
    texts = [base, base, " ".join([*near[:40], "changed", *near[41:]]), " ".join(near[3:]), shared + " tail one",
             "head two " + shared, sentence(3, 10) + "\n" + shared + "\t" + sentence(4, 9), None, "", " \n\t", "one",
             "Éa ñandú — 日本 😀 " * 12, "x" * 5000, "same " * 200, "same " * 210, sentence(5, 3000), base.upper()]
    return [(10 * i + 3, t, "x", None) for i, t in enumerate(texts)]


def table(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, DOCS)
