"""The publishing statements (the database round trip itself needs a database)."""

from tillroll.sources import jdbc


def test_insert_is_guarded_by_key():
    sql = jdbc.insert_new_sql("dim_date", "stg_dim_date_x", ["date_id", "invoice_date"], "date_id")
    assert sql == (
        "INSERT INTO dim_date (date_id, invoice_date) SELECT date_id, invoice_date FROM stg_dim_date_x s "
        "WHERE NOT EXISTS (SELECT 1 FROM dim_date t WHERE t.date_id = s.date_id)"
    )


def test_staging_takes_the_types_of_its_target():
    sql = jdbc.create_staging_sql("dim_date", "stg_dim_date_x", ["date_id", "invoice_date"])
    assert sql == "CREATE TABLE stg_dim_date_x AS SELECT date_id, invoice_date FROM dim_date WHERE 1 = 0"


def test_tables_in_load_order():
    assert jdbc.TABLE_ORDER == ("dim_customer", "dim_date", "sales_fact")
