import pytest

from tributary.plans import persons as plan
from tests.oracle import assert_same

CASES = [
    (plan.persons_by_age, plan.PERSONS_BY_AGE_SQL),
    (plan.adult_persons, plan.ADULT_PERSONS_SQL),
    (plan.teen_persons, plan.TEEN_PERSONS_SQL),
    (plan.names_by_age, plan.NAMES_BY_AGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


def test_sample_is_exact_repeatable_and_partition_free(spark, data_dir):
    a = plan.sample_persons(spark, data_dir, n=50, seed=7)
    rows = sorted(a.collect())
    assert len(rows) == 50 and len({r.id for r in rows}) == 50
    assert rows == sorted(plan.sample_persons(spark, data_dir, n=50, seed=7).collect())
    from tributary.operators.relational import sample_rows
    from tributary.session import read_table
    shuffled = read_table(spark, data_dir, "persons").repartition(7).orderBy("name")
    assert rows == sorted(sample_rows(shuffled, 50, 7, key=["id"]).collect())
    assert rows != sorted(plan.sample_persons(spark, data_dir, n=50, seed=8).collect())
    total = read_table(spark, data_dir, "persons").count()
    assert plan.sample_persons(spark, data_dir, n=total + 5, seed=1).count() == total


def test_small_people_cases(spark):
    from tributary.operators import relational as rel
    people = spark.createDataFrame([("Michael", None), ("Andy", 30), ("Justin", 19)],
                                   "name string, age bigint")
    assert [r.name for r in rel.filter_rows(people, "age > 21").collect()] == ["Andy"]
    counts = {r.age: r.cnt for r in rel.count_by_key(people, ["age"]).collect()}
    assert counts == {None: 1, 19: 1, 30: 1}
    pairs = spark.createDataFrame([("cat", 1), ("dog", 2), ("cat", 3)], "k string, v int")
    assert {r.k: r.sum_v for r in rel.sum_by_key(pairs, ["k"], "v").collect()} == {"cat": 4, "dog": 2}
    assert {r.k: r["values"] for r in rel.collect_by_key(pairs, ["k"], "v").collect()} == \
        {"cat": [1, 3], "dog": [2]}
    xs = spark.createDataFrame([(3,), (0,), (None,)], "x int")
    assert sorted((r.x, r.i) for r in rel.expand_rows(xs, "x", ["x"]).collect()) == [(3, 0), (3, 1), (3, 2)]
    nested = {r.x: r["items"] for r in rel.expand_nested(xs, "x", ["x"]).collect()}
    assert nested == {3: [0, 1, 2], 0: [], None: []}


def test_python_udf_and_count(spark):
    from tributary.operators import relational as rel
    df = spark.createDataFrame([(1, "a"), (2, "bb")], "x int, s string")
    out = rel.apply_python_udf(df, "n", lambda s: len(s) * 2, "int", "s")
    assert sorted(r.n for r in out.collect()) == [2, 4]
    assert rel.count_rows(df).first().cnt == 2
