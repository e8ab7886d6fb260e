"""Click-stream sampling and sketches: key-based sampling, repeated queries per
user, a LogLog-style distinct counter and a one-hash Bloom filter.

Each sketch is a small mergeable aggregate (16 registers, a set of slots), so
the heavy work is a map-side partial aggregate and a hot sender only inflates
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurochs.functions.datetime import from_utc_wall
from aurochs.functions.hashing import hash_bucket, loglog_bucket, loglog_zeros
from aurochs.functions.text import file_lines
from aurochs.session import checkpoint_root

LOGLOG_BITS = 4
LOGLOG_BUCKETS = 2 ** LOGLOG_BITS
MAX_BLOCKS = 4096
_CLICK_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_clicks(lines: DataFrame, value: str = "value", keep=("seq",)) -> DataFrame:
    """``At <date> <time>, sender <user>  said: <query>`` lines as
    ``(seq, ts, user, query)``; lines with fewer than seven words give nothing."""
    words = F.split(F.regexp_replace(F.col(value), r"^\s+|\s+$", ""), r"\s+")

    def click(w):
        stamp = F.regexp_replace(F.concat_ws(" ", F.get(w, 1), F.get(w, 2)), ",$", "")
        ts = F.when(stamp.rlike(_CLICK_TS), from_utc_wall(stamp.try_cast("timestamp_ntz")))
        return F.struct(ts.alias("ts"), F.get(w, 4).alias("user"), F.get(w, 6).alias("query"))

    # A generator splits each line once, whatever is filtered afterwards.
    whole = F.filter(F.array(words), lambda w: F.size(w) >= 7)
    return lines.select(*keep, F.inline(F.transform(whole, click)))


def sample_by_key(df: DataFrame, key: str, a: int, b: int) -> DataFrame:
    """Every row of the keys whose hash modulo ``b`` is below ``a``: a
    deterministic key sample (all or none of a key's rows)."""
    return df.where(hash_bucket(F.col(key), b) < a)


def repeats_per_user(clicks: DataFrame) -> DataFrame:
    """Per user: clicks, distinct queries and their difference.  Counting
    (user, query) pairs first keeps a hot sender to a few rows per task."""
    pairs = clicks.groupBy("user", "query").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy("user")
            .agg(F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("distinct_queries"))
            .withColumn("repeats", F.col("clicks") - F.col("distinct_queries")))


def summarize_repeats(per_user: DataFrame) -> DataFrame:
    """One row: mean repeats over users (null if none), users, clicks."""
    return per_user.agg(F.avg("repeats").cast("double").alias("avg_repeats"),
                        F.count(F.lit(1)).alias("n_users"),
                        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("n_clicks"))


def duplicates_per_user(clicks: DataFrame) -> DataFrame:
    return summarize_repeats(repeats_per_user(clicks))


def loglog_points(df: DataFrame, key: str = "user") -> DataFrame:
    """Each key occurrence as ``(bucket, zeros)``."""
    return df.select(loglog_bucket(F.col(key), LOGLOG_BITS).alias("bucket"),
                     loglog_zeros(F.col(key), LOGLOG_BITS).alias("zeros"))


def _all_buckets(spark) -> DataFrame:
    return spark.range(LOGLOG_BUCKETS).select(F.col("id").cast("int").alias("bucket"))


def loglog_estimate(registers: DataFrame) -> DataFrame:
    """Add the estimate ``m * 2^(sum / m)`` to a dense 16-row register table."""
    total = F.sum("register").over(Window.partitionBy())
    return registers.withColumn(
        "estimate", F.greatest(F.lit(float(LOGLOG_BUCKETS)),
                               LOGLOG_BUCKETS * F.pow(F.lit(2.0), total / LOGLOG_BUCKETS)))


def dense_registers(spark, maxima: DataFrame) -> DataFrame:
    """Registers for every bucket, 0 where a bucket saw nothing (a union with
    16 zero registers, merged by maximum like any other sketch merge)."""
    zeros = _all_buckets(spark).select("bucket", F.lit(0).alias("register"))
    both = maxima.select(F.col("bucket").cast("int"), F.col("register").cast("int")).unionByName(zeros)
    return both.groupBy("bucket").agg(F.max("register").cast("int").alias("register"))


def loglog_distinct(df: DataFrame, key: str = "user") -> DataFrame:
    """``(bucket, register, estimate)`` for buckets 0..15."""
    maxima = loglog_points(df, key).groupBy("bucket").agg(F.max("zeros").alias("register"))
    return loglog_estimate(dense_registers(df.sparkSession, maxima))


def _block_size(n: int, least: int) -> int:
    """Size of the blocks that cut ``n`` places into at most ``MAX_BLOCKS``."""
    return max(least, -(-n // MAX_BLOCKS))


def rank_in_order(df: DataFrame, order: str, block_size: int = 1 << 17) -> DataFrame:
    """Add ``_rank`` (1..N) in ``order`` order without a single-partition sort.

    Rows are cut into blocks of the (integral) order value; block counts give
    each block's offset and a row number inside the block completes the rank.
    Blocks grow with the range of the order value beyond ``MAX_BLOCKS`` of them, so
    the table of offsets has a fixed bound."""
    ends = df.agg(F.min(order).alias("low"), F.max(order).alias("high")).first()
    block_size = _block_size((ends["high"] or 0) - (ends["low"] or 0) + 1, block_size)
    blocked = df.withColumn("_blk", F.floor(F.col(order) / block_size))
    counts = blocked.groupBy("_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_blk", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_blk").orderBy(order)
    # One offset per block: AQE broadcasts it from its actual size.
    return (blocked.join(offsets, "_blk")
            .withColumn("_rank", F.col("_off") + F.row_number().over(inside))
            .drop("_blk", "_off"))


def loglog_convergence(clicks: DataFrame, order: str = "seq", key: str = "user",
                       every: int = 200, block: int = 4096) -> DataFrame:
    """The estimate over the first ``every * k`` rows in ``order`` order, for
    each checkpoint ``k``: ``(checkpoint, n_rows, estimate)``.

    Registers per checkpoint are pivoted to 16 columns and carried forward
    with a running maximum computed per block of checkpoints plus a prefix over the
    maxima of at most ``MAX_BLOCKS`` blocks."""
    # The keys feed both the block counts and the ranked rows: written once.
    checkpoint_root(clicks.sparkSession)
    clicks = clicks.select(order, key).checkpoint(eager=True)
    block = _block_size(-(-clicks.count() // every), block)
    ranked = rank_in_order(clicks, order)
    pts = ranked.select(F.call_function("div", F.col("_rank") - 1, F.lit(every)).alias("k0"), "_rank",
                        loglog_bucket(F.col(key)).alias("bucket"), loglog_zeros(F.col(key)).alias("zeros"))
    regs = [f"r{b}" for b in range(LOGLOG_BUCKETS)]
    per_k = pts.groupBy("k0").agg(
        F.max("_rank").alias("n_rows"),
        *[F.max(F.when(F.col("bucket") == b, F.col("zeros"))).alias(r) for b, r in enumerate(regs)])
    per_k = per_k.withColumn("_kb", F.call_function("div", F.col("k0"), F.lit(block)))
    local_w = Window.partitionBy("_kb").orderBy("k0").rowsBetween(Window.unboundedPreceding, 0)
    local = per_k.select("k0", "_kb", "n_rows", *[F.max(r).over(local_w).alias(r) for r in regs])
    block_max = per_k.groupBy("_kb").agg(*[F.max(r).alias(r) for r in regs])
    prior = Window.orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_kb", *[F.max(r).over(prior).alias(f"p{r}") for r in regs])
    merged = local.join(prefix, "_kb")
    cols = [F.coalesce(F.greatest(F.col(r), F.col(f"p{r}")), F.lit(0)) for r in regs]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    est = F.greatest(F.lit(float(LOGLOG_BUCKETS)),
                     LOGLOG_BUCKETS * F.pow(F.lit(2.0), total / LOGLOG_BUCKETS))
    return merged.select((F.col("k0") + 1).cast("int").alias("checkpoint"),
                         F.col("n_rows").cast("long"), est.alias("estimate"))


# ---------------------------------------------------------------- Bloom filter

BLOOM_SLOTS = 1500


def bloom_slots(words: DataFrame, word: str = "word", num_slots: int = BLOOM_SLOTS) -> DataFrame:
    """The set slots of a one-hash Bloom filter over the words:
    ``(slot, num_slots)``, one row per slot."""
    return (words.select(hash_bucket(F.col(word), num_slots).alias("slot")).distinct()
            .select(F.col("slot").cast("int"), F.lit(num_slots).cast("int").alias("num_slots")))


def bloom_bits(slots: DataFrame, num_slots: int = BLOOM_SLOTS) -> str:
    """The filter as a string of ``num_slots`` 0/1 characters.  Its size is
    fixed by ``num_slots``, whatever the data, so it ships with the plan."""
    set_slots = {row["slot"] for row in slots.select("slot").collect()}
    return "".join("1" if i in set_slots else "0" for i in range(num_slots))


def bloom_screen(files: DataFrame, bits: str, num_slots: int = BLOOM_SLOTS) -> DataFrame:
    """Lines ``(path, line_no, line)`` of ``files(path, content)`` of which no
    single-space token hits a set slot (false positives are dropped too).

    Each file's different tokens are hashed once, and its lines are searched for
    the flagged ones.  Stateless, so the same expression screens a stream."""
    def hit(token):
        return F.substring(F.lit(bits), hash_bucket(token, num_slots) + 1, 1) == "1"

    def passed(flagged):
        lines = F.transform(file_lines("content"), lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("line")))
        return F.filter(lines, lambda row: ~F.arrays_overlap(F.split(row["line"], " ", -1), flagged))

    flagged = F.filter(F.array_distinct(F.split("content", "[ \n]", -1)), hit)
    # Inside a lambda the flagged tokens are a value, so they are found once a file.
    return files.select("path", F.inline(F.flatten(F.transform(F.array(flagged), passed))))
