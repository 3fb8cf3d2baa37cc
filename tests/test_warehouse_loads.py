import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pandas as pd

from shopcube.plans import warehouse, warehouse_loads
from shopcube.plans.warehouse_store import StoredWarehouse
from shopcube.session import run_dir
from tests.sequential_replay import replay

TIMES = [dt.datetime(2024, 3, 1), dt.datetime(2024, 9, 1), dt.datetime(2025, 1, 1)]


def _facts(log):
    """Each order's document and the instant of its call, from a call-by-call replay."""
    versions, _, _, facts = replay(log)
    for f in facts:
        c, p = versions["customer"][f["customer_dim_id"] - 1], versions["product"][f["product_dim_id"] - 1]
        yield f["order_id"], f["logged_at"], (f["order_date"], c["key"], c["name"], c["city"], p["key"], p["name"], p["price"], f["amount"])


def test_reports_and_synced_documents_equal_a_loop_over_the_loads(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    log = pd.read_parquet(f"{tables_dir}/warehouse_log.parquet").drop_duplicates("seq").sort_values("seq")
    # made up: some calls arrive months late
    log["logged_at"] = log["logged_at"].where(log["seq"] % 17 != 0, log["logged_at"] - pd.Timedelta(days=70))
    log["arrived"] = log["logged_at"].cummax()
    calls = warehouse.log(spark, tables_dir).selectExpr(
        "* except (logged_at)", "if(seq % 17 = 0, logged_at - interval 70 days, logged_at) as logged_at")

    cities, documents, mark = defaultdict(lambda: [0, Decimal(0), Decimal(0)]), {}, None
    for time in TIMES:
        facts = list(_facts(log[log["arrived"] < time]))
        for order_id, logged_at, doc in facts:
            city = cities[time.date(), doc[3]]
            city[0], city[1], city[2] = city[0] + 1, city[1] + doc[7], city[2] + doc[6] - doc[7]
        taken = [fact for fact in facts if mark is None or fact[1] >= mark]
        documents |= {order_id: doc for order_id, _, doc in taken}
        mark = max((fact[1] for fact in taken), default=mark)
    full = {order_id: doc for order_id, _, doc in _facts(log)}
    issues = {i: "missing" if i not in documents else "surplus" if i not in full else "stale"
              for i in documents.keys() | full.keys() if documents.get(i) != full.get(i)}
    assert len(set(issues.values())) > 1

    base = run_dir(spark, "loads")
    report = warehouse_loads.city_report_per_load(StoredWarehouse(spark, f"{base}/a"), calls, TIMES)
    assert {(r.load_date, r.city): [r.facts, r.total_amount, r.price_minus_amount] for r in report.collect()} == cities
    audit = warehouse_loads.sync_audit(StoredWarehouse(spark, f"{base}/b"), warehouse.DocumentTable(spark, f"{base}/c"), calls, TIMES)
    assert dict(map(tuple, audit.collect())) == issues
