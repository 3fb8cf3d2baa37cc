"""A call-by-call replay of the warehouse log in plain Python, for tests."""

from __future__ import annotations

import pandas as pd


def _long(value, limit):
    return value is not None and len(value) > limit


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def replay(log: pd.DataFrame):
    rows = log.drop_duplicates(subset=["seq"]).sort_values(["logged_at", "seq"])
    versions = {"customer": [], "product": []}
    current = {"customer": {}, "product": {}}   # key -> index into versions
    rejected, noops, facts, seen_orders = [], [], [], set()
    for r in rows.itertuples(index=False):
        r = {k: _none(v) for k, v in r._asdict().items()}
        kind, t, seq = r["kind"], r["logged_at"], r["seq"]
        if kind in ("add_customer", "add_product"):
            ent = "customer" if kind == "add_customer" else "product"
            key = r["customer_id"] if ent == "customer" else r["product_id"]
            if ent == "customer":
                bad = (key is None or r["name"] is None or _long(key, 20)
                       or any(_long(r[c], 100) for c in ("name", "email", "city")))
                attrs = {"name": r["name"], "email": r["email"], "city": r["city"]}
            else:
                bad = (key is None or r["name"] is None or r["price"] is None or _long(key, 20)
                       or any(_long(r[c], 100) for c in ("name", "category")))
                attrs = {"name": r["name"], "category": r["category"], "price": r["price"]}
            if bad:
                rejected.append((seq, kind, "invalid"))
            elif key in current[ent]:
                rejected.append((seq, kind, "key_exists"))
            else:
                versions[ent].append(dict(key=key, start=t, end=None, seq=seq, **attrs))
                current[ent][key] = len(versions[ent]) - 1
        elif kind in ("update_city", "update_price"):
            ent, field = ("customer", "city") if kind == "update_city" else ("product", "price")
            key = r["customer_id"] if ent == "customer" else r["product_id"]
            value = r[field]
            if key is None or key not in current[ent]:
                rejected.append((seq, kind, "unknown_key"))
                continue
            if value is None and field == "price" or field == "city" and _long(value, 100):
                rejected.append((seq, kind, "invalid"))
                continue
            cur = versions[ent][current[ent][key]]
            if cur[field] == value:
                noops.append((seq, kind))
                continue
            if not t > cur["start"]:
                rejected.append((seq, kind, "not_later"))
                continue
            cur["end"] = t
            new = dict(cur, start=t, end=None, seq=seq)
            new[field] = value
            versions[ent].append(new)
            current[ent][key] = len(versions[ent]) - 1
        elif kind == "add_order":
            p = current["product"].get(r["product_id"])
            c = current["customer"].get(r["customer_id"])
            if p is None:
                rejected.append((seq, kind, "missing_product"))
            elif c is None:
                rejected.append((seq, kind, "missing_customer"))
            elif r["order_id"] is None or _long(r["order_id"], 20):
                rejected.append((seq, kind, "invalid"))
            elif r["amount"] is None:
                rejected.append((seq, kind, "null_amount"))
            elif r["order_id"] in seen_orders:
                rejected.append((seq, kind, "duplicate_order"))
            else:
                seen_orders.add(r["order_id"])
                facts.append(dict(order_id=r["order_id"], product_dim_id=None,
                                  customer_dim_id=None, _p=p, _c=c,
                                  order_date=r["order_date"] or t, amount=r["amount"], logged_at=t))
        else:
            rejected.append((seq, kind, "invalid"))
    # ids follow creation order, which is the list order
    for f in facts:
        f["product_dim_id"] = f.pop("_p") + 1
        f["customer_dim_id"] = f.pop("_c") + 1
    return versions, rejected, noops, facts
