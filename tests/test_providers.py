"""Provider reports and the product catalogue on hand-built tables (the
provider, schedule and page tables are not in the sample data). Every name,
e-mail and page below is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carebook.operators.windows import fill_within_group
from carebook.operators.joins import apply_mapping
from carebook.functions.text import split_zip, tidy_text, rewrite_text, extract_text
from carebook.functions.dates import parse_datetime
from carebook.plans import catalogue, providers
from carebook.plans.booking import fee_receiver

D = dt.datetime(2024, 3, 5, 8, 0)


def _clinics(spark):
    return spark.createDataFrame([(1, "Clinic A", "active", "1"), (2, "Clinic B", "active", "2"),
                                  (3, "ABC Clinic", "inactive", "3")], "id bigint, name string, status string, phone string")


def test_clinic_specialties_and_attach(spark):
    bridge = spark.createDataFrame([(1, 10, 1), (1, 11, 0), (2, 11, 1), (3, 10, 1)],
                                   "clinic_id bigint, specialty_id bigint, is_primary int")
    spec = spark.createDataFrame([(10, "Nhi", "Paediatrics"), (11, "Da liễu", "Dermatology")],
                                 "id bigint, name_vi string, name_en string")
    exc = spark.createDataFrame([("clinic", "3, 9")], "type string, list_user string")
    got = {r.clinic_id: r.primary_spec_name_en for r in providers.clinic_specialties(_clinics(spark), bridge, spec, exc).collect()}
    assert got == {1: "Paediatrics", 2: "Dermatology"}
    facts = spark.createDataFrame([(100, 1), (101, 5)], "appointment_id bigint, clinic_id bigint")
    spec_df = providers.clinic_specialties(_clinics(spark), bridge, spec, exc)
    got = {r.appointment_id: r.primary_spec_name_en for r in providers.appointments_by_specialty(facts, spec_df).collect()}
    assert got == {100: "Paediatrics", 101: None}


def _people(spark):
    users = spark.createDataFrame([(1, D, "a@x.test", "0900000001"), (2, D, "b@x.test", None), (3, D, None, None)],
                                  "id bigint, created_at timestamp_ntz, email string, phone_number string")
    admins = spark.createDataFrame([(50, 1, "Admin One", "clinic"), (51, 2, "Admin Two", "clinic")],
                                   "id bigint, user_id bigint, display_name string, type string")
    doctors = spark.createDataFrame([(70, 3, "Dr Three", "active", "standalone"), (71, 2, "Dr Manager", "active", "manager")],
                                    "id bigint, user_id bigint, display_name string, status string, type string")
    return users, admins, doctors


def test_practitioner_activity(spark):
    users, admins, doctors = _people(spark)
    admin_clinic = spark.createDataFrame([(50, 1, "owner", "active", D), (51, 1, None, "active", D), (51, 2, "staff", "active", D)],
                                         "admin_id bigint, clinic_id bigint, role string, status string, updated_at timestamp_ntz")
    doctor_clinic = spark.createDataFrame([(70, 2, "owner"), (71, 1, "member")], "doctor_id bigint, clinic_id bigint, role string")
    ev = lambda i, by, action, sub, ch: (i, 900 + i, by, D, "appointments", action, sub,
                                         None if ch is None else f'{{"status": {{"original": "request", "changes": "{ch}"}}}}')
    events = spark.createDataFrame([
        ev(1, 1, "update", "changed_status", "approve"), ev(2, 1, "update", "changed_status", "reject"),
        ev(3, 1, "created", None, None), ev(4, 3, "update", "changed_status,changed_time", "approve"),
        (5, 1, 1, D, "appointments", "update", "changed_status", "not json"),
    ], "id bigint, data_id bigint, created_by bigint, updated_at timestamp_ntz, table_name string, action string, "
       "sub_action string, data_changed string")
    rows = providers.practitioner_activity(_clinics(spark), admins, admin_clinic, doctors, doctor_clinic, users, events).collect()
    got = {(r.clinic_name, r.staff_name): (r.staff_type, r.appointments_accepted, r.appointments_added) for r in rows}
    assert got == {
        ("Clinic A", "Admin One"): ("Practice Manager", 1, 1),
        ("Clinic A", "Admin Two"): ("Practice Manager", 0, 0),
        ("Clinic B", "Admin Two"): ("Practice Staff", 0, 0),
        ("Clinic B", "Dr Three"): ("Practice Manager", 1, 0),
    }


def test_active_accounts_branches(spark):
    users, admins, doctors = _people(spark)
    admin_clinic = spark.createDataFrame([(50, 1, "active", D), (51, 3, "active", D)],
                                         "admin_id bigint, clinic_id bigint, status string, updated_at timestamp_ntz")
    admin_doctor = spark.createDataFrame([(51, 70, "active", None)],
                                         "admin_id bigint, doctor_id bigint, status string, updated_at timestamp_ntz")
    activations = spark.createDataFrame([(70, None, D), (None, 1, D)], "doctor_id bigint, clinic_id bigint, updated_at timestamp_ntz")
    rows = providers.active_accounts(doctors, admins, admin_clinic, admin_doctor, _clinics(spark), users, activations).collect()
    got = sorted((r.table_name, r.account_type, r.name, r.has_activation_date) for r in rows)
    assert got == [
        ("clinic", "Clinic", "Clinic A", "Yes"), ("clinic", "Clinic", "Clinic B", "No"),
        ("doctor", "Standalone", "Dr Three", "Yes"),
        ("nondoctor", "Manager", "Dr Manager", "No"), ("nondoctor", "Secretary", "Admin One", "Yes"),
        ("nondoctor_standalone", "Secretary", "Admin Two", "No"),
    ]


def test_weekly_capacity(spark):
    users, _, _ = _people(spark)
    doctors = spark.createDataFrame([(70, 3, "Dr Three", "active"), (72, 1, "Dr Test Account", "active")],
                                    "id bigint, user_id bigint, display_name string, status string")
    doctor_clinic = spark.createDataFrame([(70, 1, "owner"), (72, 1, "member")], "doctor_id bigint, clinic_id bigint, role string")
    days = ["mon", "tue", "wed", "thurs", "fri", "sat", "sun"]
    sched = spark.createDataFrame([(70, '{"08:00": 2, "09:00": 3}', '[{"am": 1, "pm": 2}]', None, "{}", None, None, None),
                                   (72, '{"08:00": 9}', None, None, None, None, None, None)],
                                  "doctor_id bigint, " + ", ".join(f"{d} string" for d in days))
    rows = providers.weekly_capacity(doctors, doctor_clinic, _clinics(spark), users, sched, ["%test%", "%demo%"], ["%test%", "%abc%"]).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.doctor_id, r.mon, r.tue, r.wed, r.thurs, r.week_slots) == (70, 5.0, 3.0, None, 0.0, 8.0)


# Made-up listing page.
PAGE = """<html><body><div class="list"><div class='product-info hot'><h3 class="product-name"><a href="#">Thuốc Panadol 500mg giảm
 đau</a></h3><p class="product-price"><b>12.000&#273;</b>&nbsp;/&nbsp;Hộp</p><span class="product-badge">Bán chạy</span>
<div class="product-form"><b>Dạng bào chế:</b> Viên nén<br></div><div class="product-ingredient"><b>Thành phần:</b> Paracetamol</div></div>
<!-- <div class="product-info"><h3 class="product-name">Gone</h3></div> -->
<div class="product-info"><h3 class="product-name">Kem A</h3><span class="product-badge"></span></div><div class="other">ignored</div></div>"""


def test_product_catalogue_from_cards(spark):
    pages = spark.createDataFrame([("p1", PAGE), ("p2", PAGE), ("p3", None)], "page_id string, html string")
    assert [c.card_no for c in catalogue.extract_cards(pages).where("page_id = 'p1'").collect()] == [0, 1]
    got = [tuple(r) for r in catalogue.product_catalogue(pages).collect()]
    assert got == [("Thuốc Panadol 500mg giảm đau", "Panadol 500mg", 13, "Bán chạy", "Viên nén", "Paracetamol", "12.000đ/Hộp"),
                   ("Kem A", "Kem A", 5, None, None, None, None)]


def test_column_helpers(spark):
    df = spark.createDataFrame([("a,b,c", "1,2", " hello-world x2 ", "12/03/2024")], "n string, v string, t string, d string")
    r = df.select(split_zip(["n", "v"], ",", ["n", "v"]).alias("z"), tidy_text("t", ["strip", "title"]).alias("title"),
                  rewrite_text("t", [("-", " ", False), (r"x(\d)", "#$1", True)]).alias("rw"),
                  extract_text("t", r"\d+").alias("num"),
                  parse_datetime("d", ["yyyy-MM-dd", "dd/MM/yyyy"]).alias("ts")).first()
    assert [(z.n, z.v) for z in r.z] == [("a", "1"), ("b", "2")]
    assert r.title == "Hello-World X2"
    assert r.rw == " hello world #2 "
    assert r.num == "2"
    assert r.ts == dt.datetime(2024, 3, 12)


def test_fill_within_group_and_mapping(spark):
    df = spark.createDataFrame([("ann", 3, None), ("ann", 2, "7"), ("ann", 1, " "), ("bob", 1, None), (None, 5, "9")],
                               "name string, seq int, agent string")
    got = sorted((r.name, r.seq, r.agent) for r in fill_within_group(df, "name", "agent", [F.col("seq").desc()]).collect()
                 if r.name is not None)
    assert got == [("ann", 1, "7"), ("ann", 2, "7"), ("ann", 3, "7"), ("bob", 1, None)]
    mapping = spark.createDataFrame([("x", "G1"), ("x", "G0"), ("", "G9")], "k string, grp string")
    items = spark.createDataFrame([("x",), ("y",)], "k string")
    assert sorted((r.k, r.grp) for r in apply_mapping(items, mapping, "k", "grp").collect()) == [("x", "G0"), ("y", None)]


def test_fee_receiver_rules(spark):
    df = spark.createDataFrame([(744, "giao cho An"), (744, "an và bình"), (744, None), (1, "an")], "clinic bigint, reason string")
    expr = fee_receiver(F.col("clinic"), F.col("reason"), clinic=744, rules=[("an", "An"), ("bình", "Binh")], default="0")
    assert [r.f for r in df.select(expr.alias("f")).collect()] == ["An", "Binh", "0", None]
