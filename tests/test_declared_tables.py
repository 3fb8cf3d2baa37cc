from shopcube.plans import declared_tables as declared
from shopcube.plans.store_jobs import judged_extracts
from shopcube.session import run_dir


def test_reset_empties_filled_tables_and_reloads_the_same_rows(spark, odd_dir):
    base = run_dir(spark, "declared")
    shop = declared.DeclaredStore(spark, "shop_test_" + base[-8:], base)
    shop.reset()  # works without any table
    extracts = {name.removeprefix("shop_"): rows for name, rows in judged_extracts(spark, odd_dir)[0].items()}
    reviews = spark.sql("select 1L review_id, 1L customer_id, 1L product_id, 5 rating, 'good' comment, date'2024-01-01' review_date")
    shop.load({**extracts, "reviews": reviews})
    before = {name: sorted(map(tuple, shop.table(name).collect()), key=str) for name in declared.DECLARED}
    spark.sql(f"DROP TABLE `{shop.database}`.`shopping_cart`")
    shop.reset()
    assert all(shop.table(name).isEmpty() and shop.table(name).schema == schema for name, schema in declared.DECLARED.items())
    shop.load({**extracts, "reviews": reviews})
    counts = {r.table_name: tuple(r)[1:] for r in declared.reset_and_reload(shop, extracts).collect()}
    assert counts == {name: (len(rows), 0, len(rows) if name in extracts else 0) for name, rows in before.items()}
    assert all(sorted(map(tuple, shop.table(name).collect()), key=str) == before[name] for name in extracts)
