"""Mix documents to target shares by iterative proportional fitting.

Token counts per combination of source, language and topic are scaled to the
target share of every source, then of every language, then of every topic, over
and over, until all three hold.  A combination's weight over its tokens is how
much its documents should count.  Scaled to a budget of tokens, it is how often
each of them is taken: a rare combination's more than once if need be, so it
does not thin the others."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from aurochs.session import checkpoint_root

SWEEPS = 8
FLATTEN = 0.95
TOPICS = {"legal": r"(?i)\blicen[sc]e|copyright", "web": r"(?i)https?://|www\."}
Targets = Mapping[str, Mapping[str, float]]


def tokens_of(text: Column) -> Column:
    """Words of the whole text, at least one so that every document counts."""
    return F.greatest(F.lit(1), F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))).cast("long")


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The first topic whose pattern the text holds, else ``general``."""
    topic = F.lit("general")
    for name, pattern in reversed(topics.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def rake(cells: DataFrame, by: list[str], targets: Targets | None = None, flatten: float = FLATTEN,
         sweeps: int = SWEEPS) -> DataFrame:
    """Add ``weight`` to ``cells``, a table of ``tokens`` per combination of
    ``by``: the tokens scaled so that every column's values have their shares.

    ``targets`` gives a column's shares; a value that it leaves out gets none.  A
    column without targets is flattened: each value aims at its own token count
    to the power ``flatten``, which takes from the largest and gives to the rest."""
    aims = {}
    for name in by:
        shares = (targets or {}).get(name)
        if shares is None:
            cells = cells.withColumn(f"aim_{name}", F.pow(F.sum("tokens").over(Window.partitionBy(name)), flatten))
        else:
            pairs = [F.lit(x) for item in shares.items() for x in item]
            cells = cells.withColumn(f"aim_{name}", F.coalesce(F.create_map(*pairs)[F.col(name)], F.lit(0.0)))
        aims[name] = F.col(f"aim_{name}")
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(sweeps):
        for name in by:
            now = F.sum("weight").over(Window.partitionBy(name))
            cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * aims[name] / now).otherwise(0.0))
    return cells.drop(*[f"aim_{name}" for name in by])


def mixing_probabilities(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                         lang: str = "lang", topics: Mapping[str, str] = TOPICS, targets: Targets | None = None,
                         flatten: float = FLATTEN, seed: int = 11, budget: float | None = None) -> DataFrame:
    """``(doc_id, source, lang, topic, tokens, probability, selected, rate,
    copies)`` per document.

    ``rate`` is how many copies of a document are expected: with them, the tokens
    have the target shares and add up to ``budget``, by default as many as all
    documents have.  ``copies`` is the whole number drawn for it, by a hash of the
    id and ``seed``, so a rerun draws the same ones.  ``selected`` tells whether
    there is any copy and ``probability`` how likely that is.

    A null source or language counts as the value ``""``, a null or empty text
    as one token of topic ``general``.  Rows that repeat an id are drawn alike,
    other columns are ignored and an empty table gives an empty result."""
    checkpoint_root(docs.sparkSession)
    by = ["source", "lang", "topic"]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                       F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(topic_of(F.col(text), topics), F.lit("general")).alias("topic"),
                       tokens_of(F.col(text)).alias("tokens")).checkpoint()
    cells = rake(rows.groupBy(*by).agg(F.sum("tokens").alias("tokens")), by, targets, flatten)
    cells = cells.select(*by, "tokens", "weight").checkpoint()
    tokens, weight = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    scale = (tokens if budget is None else budget) / weight if weight else 0.0
    cells = cells.select(*by, (F.col("weight") / F.col("tokens") * scale).alias("rate"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    whole = F.floor("rate")
    return (rows.join(cells, by).withColumn("copies", whole + (draw < F.col("rate") - whole).cast("long"))
            .select("doc_id", *by, "tokens", F.least(F.lit(1.0), "rate").alias("probability"),
                    (F.col("copies") > 0).alias("selected"), "rate", "copies"))
