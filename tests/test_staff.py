import pytest
from pyspark.sql import types as T

from tessera.plans import staff
from tessera.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck

CASES = [
    (staff.salary_dense_rank, staff.SALARY_DENSE_RANK_SQL),
    (staff.top_salaries_per_department, staff.TOP_SALARIES_PER_DEPARTMENT_SQL),
    (staff.payroll_by_department, staff.PAYROLL_BY_DEPARTMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_dense_rank_ties_and_nulls(spark):
    # Staff of a lighthouse, made up for the test: ties at the top and below it, a null salary,
    # a department in another case and one that is missing.
    rows = [
        (1, "Keeper A", "lamp", 310.0), (2, "Keeper B", "lamp", 310.0), (3, "Keeper C", "lamp", 290.0),
        (4, "Keeper D", "lamp", None), (5, "Piper", "horn", 120.0), (6, "Drummer", "horn", 450.0),
        (7, "Fiddler", "horn", 120.0), (8, "Singer", "horn", 75.5), (9, "Boatman", "Lamp", 20.0),
        (10, "Stowaway", None, 5.0),
    ]
    df = spark.createDataFrame(
        [r + (None,) for r in rows], SCHEMAS["employees"]
    )
    got = {r.employee_id: r.salary_rank for r in staff.rank_salaries(df).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 3, 5: 2, 6: 1, 7: 2, 8: 3, 9: 1, 10: 1}
    top = {r.employee_id for r in staff.rank_salaries(df, max_rank=1).collect()}
    assert top == {1, 2, 6, 9, 10}


def test_inline_table_keeps_rows_and_types(spark, sf):
    schema = staff.employee_row_schema(spark, sf)
    assert [(f.name, f.dataType) for f in schema.fields] == [
        ("name", T.StringType()), ("department", T.StringType()), ("salary", T.DoubleType()),
    ]
    rows = [(" Zoë ", "horn", 120.0), (" Zoë ", "horn", 120.0), ("Åsa", None, None)]
    got = staff.inline_table(spark, rows, schema).collect()
    assert [tuple(r) for r in got] == rows


def test_inline_table_rejects_wrong_type(spark, sf):
    schema = staff.employee_row_schema(spark, sf)
    with pytest.raises(Exception):
        staff.inline_table(spark, [("a", "b", "not a number")], schema).collect()
