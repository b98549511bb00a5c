"""Reports whose result plain SQL cannot state exactly: approximate
sketches within their stated error, identity graphs against a brute-force
union-find, learned models against held-out quality bars."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from carebook import jobs

from conftest import duck


def _exact(folder, sql):
    return duck(folder).execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_approx_distinct_patients_within_error(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r.clinic_id, r.month): (r.patients, r.appointments) for r in jobs.approx_distinct_patients(spark, folder).collect()}
    want = _exact(folder, """SELECT clinic_id, CAST(date_trunc('month', created_at) AS DATE), count(DISTINCT patient_id), count(*)
                             FROM appointments GROUP BY ALL""")
    assert len(got) == len(want)
    close = 0
    for clinic, month, patients, appointments in want:
        est, n = got[(clinic, month)]
        assert n == appointments
        if patients < 100:
            assert est == patients
        close += abs(est - patients) <= 0.05 * patients
    assert close >= 0.95 * len(want)


def test_order_value_quantiles_within_rank_error(spark, small):
    got = jobs.approx_order_value_quantiles(spark, small).collect()
    ledger = jobs.shop_ledger(spark, small).where("type_report = 'Cares Actual'").collect()
    first = {}
    # An order's first line repeats once per coupon code; the smaller total is kept.
    for r in sorted(ledger, key=lambda r: (r.order_id, r.order_item_id, r.order_total)):
        first.setdefault(r.order_id, r)
    by_month = collections.defaultdict(list)
    for r in first.values():
        by_month[dt.date(r.create_date.year, r.create_date.month, 1)].append(float(r.order_total))
    assert len(got) == len(by_month)
    for row in got:
        values = sorted(by_month[row.month])
        n = len(values)
        assert row.orders == n
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)]:
            target = q * n
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - float(v)) < 0.005]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * n) + 1


def test_top_products_hold_the_bound(spark, small):
    got = jobs.approx_top_products(spark, small).collect()
    sales = jobs.product_monthly_sales(spark, small).collect()
    by_month = collections.defaultdict(dict)
    for r in sales:
        by_month[r.month][r.product_id] = float(r.quantity)
    picked = collections.defaultdict(dict)
    for r in got:
        picked[r.month][r.rank] = r
    for month, qty in by_month.items():
        ranks = picked[month]
        assert sorted(ranks) == list(range(1, min(10, len(qty)) + 1))
        bound = 0.01 * sum(qty.values())
        for r in ranks.values():
            assert abs(float(r.quantity) - qty[r.product_id]) <= bound
        tenth = sorted(qty.values(), reverse=True)[min(10, len(qty)) - 1]
        chosen = {r.product_id for r in ranks.values()}
        assert all(p in chosen for p, q in qty.items() if q > tenth + bound)


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for group in links.values():
        group = list(group)
        for other in group[1:]:
            a, b = find(group[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    members = collections.defaultdict(list)
    for n, c in comp.items():
        members[c].append(n)
    return {n: (min(members[c]), len(members[c])) for n, c in comp.items()}


def _phone_key(p):
    import re
    if p is None:
        return None
    m = re.search(r"[0-9]{9,}", re.sub(r"[\s.\-()\[\]]", "", p))
    if not m:
        return None
    d = m.group(0)
    code = "84" if len(d) <= 10 or d.startswith("0") else "1" if d.startswith("1") else d[:2]
    national = d[1:] if d.startswith("0") else d[len(code):] if d.startswith(code) else d
    return f"(+{code}){national}"


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_customer_identity_graph_matches_union_find(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    orders = jobs.shop_orders(spark, folder).where("post_type = 'shop_order'").collect()
    links = collections.defaultdict(set)
    for o in orders:
        k = _phone_key(o.billing_phone)
        if k:
            links["p" + k].add(o.order_id)
        e = (o.billing_email or "").strip().lower()
        if e:
            links["e" + e].add(o.order_id)
    want = _components([o.order_id for o in orders], links)
    got = {r.order_id: (r.identity_id, r.size) for r in jobs.customer_identity_graph(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_patient_identity_graph_matches_union_find(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    con = duck(folder)
    patients = con.execute("SELECT id, user_id FROM patients").fetchall()
    phones = dict(con.execute("SELECT id, phone_number FROM users").fetchall())
    links = collections.defaultdict(set)
    for pid, uid in patients:
        if uid is not None:
            links[f"u{uid}"].add(pid)
            k = _phone_key(phones.get(uid))
            if k:
                links["p" + k].add(pid)
    want = _components([p for p, _ in patients], links)
    got = {r.patient_id: (r.person_id, r.size) for r in jobs.patient_identity_graph(spark, folder).collect()}
    assert got == want


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_no_show_risk_quality(spark, small):
    risk = {r.appointment_id: r.risk for r in jobs.no_show_risk(spark, small).collect()}
    rows = duck(small).execute("""SELECT id, is_show FROM appointments
                                  WHERE status = 'approve' AND created_at >= TIMESTAMP '2025-07-01'""").fetchall()
    assert set(risk) == {i for i, _ in rows}
    assert all(0.0 <= v <= 1.0 for v in risk.values())
    labelled = [(risk[i], 1 if s == "0" else 0) for i, s in rows if s in ("0", "1")]
    assert _auc(labelled) >= 0.5
    observed = sum(y for _, y in labelled) / len(labelled)
    mean = sum(s for s, _ in labelled) / len(labelled)
    assert abs(mean - observed) <= 0.05


def test_gender_from_name_beats_majority(spark, small):
    import unicodedata
    got = {r.name: r.predicted for r in jobs.gender_from_name(spark, small).collect()}
    rows = duck(small).execute("SELECT id, gender, display_name FROM patients WHERE display_name IS NOT NULL").fetchall()
    norm = lambda s: unicodedata.normalize("NFC", s).strip().lower()
    held = collections.defaultdict(collections.Counter)
    targets = set()
    for pid, g, name in rows:
        if pid % 2 == 1 and norm(name):
            targets.add(norm(name))
            if g in (1, 2):
                held[norm(name)]["Male" if g == 1 else "Female"] += 1
    assert set(got) == targets
    assert set(got.values()) <= {"Male", "Female"}
    truth = {n: c.most_common(1)[0][0] for n, c in held.items()}
    accuracy = sum(got[n] == g for n, g in truth.items()) / len(truth)
    share = collections.Counter(truth.values()).most_common(1)[0][1] / len(truth)
    assert accuracy >= share
