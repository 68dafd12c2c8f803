import duckdb

from visitflow import jobs
from visitflow.operators.products import TOP_PRODUCTS_BY_CITY_SQL


def test_top_products_by_city_equals_the_plain_statement(spark, sf0001, tmp_path):
    jobs.actions(spark, sf0001).write.parquet(str(tmp_path / "a"))
    con = duckdb.connect()
    con.sql(f"CREATE VIEW a AS SELECT * FROM '{tmp_path}/a/*.parquet'")
    con.sql(f"CREATE VIEW user_info AS SELECT * FROM '{sf0001}/user_info.parquet'")
    expected = sorted(con.sql(TOP_PRODUCTS_BY_CITY_SQL).fetchall(), key=repr)
    assert expected and sorted(map(tuple, jobs.top_products_by_city(spark, sf0001).collect()), key=repr) == expected
