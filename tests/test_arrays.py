from aurochs.functions.arrays import (array_flatten_text, array_sub_left, array_sub_right, array_sum,
                                      array_zip, array_zip_with)
from aurochs.plans import arrays as plans
from tests.compare import assert_same_rows, duck_rows


def test_fold_and_zip_known_answers(spark):
    df = spark.createDataFrame([([1, 2, 3], [4, 5, 6], [7, 8, 9], [5, 1, 2], [1, 1, 1])],
                               "a array<bigint>, b array<bigint>, c array<bigint>, d array<bigint>, e array<bigint>")
    r = df.select(array_sum("a").alias("s"), array_sub_left("d").alias("l"),
                  array_sub_right("d").alias("r"),
                  array_zip("a", "b").alias("z2"), array_zip("a", "b", "c").alias("z3"),
                  array_zip_with(lambda x, y: x + y, "a", "b").alias("w2"),
                  array_zip_with(lambda x, y, z: x + y + z, "a", "b", "e").alias("w3")).first()
    assert (r.s, r.l, r.r) == (6, 2, 6)
    assert [list(x) for x in r.z2] == [[1, 4], [2, 5], [3, 6]]
    assert [list(x) for x in r.z3] == [[1, 4, 7], [2, 5, 8], [3, 6, 9]]
    assert r.w2 == [5, 7, 9] and r.w3 == [6, 8, 10]


def test_empty_and_short_arrays(spark):
    df = spark.createDataFrame([([], [1, 2]), ([7], [1])], "a array<bigint>, b array<bigint>")
    rows = df.select(array_sum("a").alias("s"), array_sub_left("a").alias("l"),
                     array_sub_right("a").alias("r"), array_zip("a", "b").alias("z")).collect()
    assert (rows[0].s, rows[0].l, rows[0].r, rows[0].z) == (0, None, None, [])
    assert (rows[1].s, rows[1].l, rows[1].r, len(rows[1].z)) == (7, 7, 7, 1)


def test_flatten_known_answer(spark):
    df = spark.createDataFrame([("[1,[2,[3,4],[5,6],7],8,[9,10]]",), ("[]",), ("[[-3],[[0]]]",)], "t string")
    got = [r.f for r in df.select(array_flatten_text("t").alias("f")).collect()]
    assert got == [list(range(1, 11)), [], [-3, 0]]


def test_against_sql(spark, sf001):
    for job, sql in [(plans.order_quantity_folds, plans.ORDER_QUANTITY_FOLDS_SQL),
                     (plans.order_line_zip, plans.ORDER_LINE_ZIP_SQL)]:
        try:
            assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))
        except AssertionError as e:
            raise AssertionError(f"{job.__name__}: {e}") from e
