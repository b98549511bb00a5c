"""Provider reports: clinic specialties, practitioner activity, the account
census and weekly capacity from schedules.

They take provider tables (doctors, admins, their clinic memberships,
specialties, schedules) as DataFrames; every report is a few joins and at
most one grouped aggregate over the audit log.
Membership and specialty tables are small dimensions: Spark broadcasts
them only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.functions import jsonf
from carebook import config as cfg
from carebook.functions.text import concat_fields
from carebook.operators.aggregates import month_of
from carebook.operators.joins import exclude_listed
from carebook.operators.reshape import sum_json_values
from carebook.session import materialize


def clinic_specialties(clinics: DataFrame, clinic_specialty: DataFrame, specialty: DataFrame,
                       exceptions: DataFrame | None = None) -> DataFrame:
    """Primary specialty of each clinic (``is_primary`` = 1), with its Vietnamese
    and English names; clinics on the exception list are left out.

    ``clinic_specialty``: clinic_id, specialty_id, is_primary.
    ``specialty``: id, name_vi, name_en.
    """
    spec = specialty.select(F.col("id").alias("specialty_id"), "name_vi", "name_en")
    x = (clinics.select(F.col("id").alias("clinic_id"), F.col("name").alias("clinic_name"))
         .join(clinic_specialty.where(F.col("is_primary").cast("string") == "1"), "clinic_id", "inner")
         .join(spec, "specialty_id", "left"))
    x = exclude_listed(x, exceptions, {"clinic": "clinic_id"})
    return x.select("clinic_id", "clinic_name", F.col("name_vi").alias("primary_spec_name_vi"),
                    F.col("name_en").alias("primary_spec_name_en"))


def appointments_by_specialty(facts: DataFrame, specialties: DataFrame) -> DataFrame:
    """Appointment facts with their clinic's primary specialty attached."""
    spec = specialties.select("clinic_id", "primary_spec_name_vi", "primary_spec_name_en")
    return facts.join(spec, "clinic_id", "left")


def _activity_counts(event_logs: DataFrame) -> DataFrame:
    """Per acting user: status changes to approve and created appointments,
    both from one pass over the audit log."""
    ev = event_logs.where(F.col("table_name") == "appointments")
    target = F.try_variant_get(jsonf.parse(F.col("data_changed")), "$.status.changes", "string")
    return ev.groupBy(F.col("created_by").alias("user_id")).agg(
        F.count_if(F.coalesce(F.col("sub_action").contains("changed_status") & (target == "approve"), F.lit(False)))
        .alias("accepted"),
        F.count_if(F.col("action") == "created").alias("added"))


def practitioner_activity(clinics: DataFrame, admins: DataFrame, admin_clinic: DataFrame, doctors: DataFrame,
                          doctor_clinic: DataFrame, users: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Clinic admins and owner doctors with the appointments they accepted and
    added.  Admins with role owner or no role are Practice Manager, other
    admins Practice Staff; owner doctors are Practice Manager.

    ``admins`` / ``doctors``: id, user_id, display_name; ``admin_clinic``:
    admin_id, clinic_id, role; ``doctor_clinic``: doctor_id, clinic_id, role.
    """
    c = clinics.select(F.col("id").alias("clinic_id"), F.col("name").alias("clinic_name"))
    u = users.select(F.col("id").alias("user_id"), "email", F.col("phone_number").alias("phone"),
                     F.col("created_at").alias("account_created_at"))
    admin_rows = (admin_clinic.join(admins.withColumnRenamed("id", "admin_id"), "admin_id")
                  .select("clinic_id", "user_id", F.col("display_name").alias("staff_name"),
                          F.when(F.col("role") != "owner", F.lit("Practice Staff"))
                          .otherwise(F.lit("Practice Manager")).alias("staff_type")))
    owner_rows = (doctor_clinic.where(F.col("role") == "owner").join(doctors.withColumnRenamed("id", "doctor_id"), "doctor_id")
                  .select("clinic_id", "user_id", F.col("display_name").alias("staff_name"),
                          F.lit("Practice Manager").alias("staff_type")))
    staff = admin_rows.unionByName(owner_rows).distinct()
    counts = _activity_counts(event_logs)
    x = staff.join(c, "clinic_id").join(u, "user_id").join(counts, "user_id", "left")
    return x.select("clinic_name", "staff_name", "staff_type", "email", "phone", "account_created_at",
                    F.coalesce("accepted", F.lit(0)).alias("appointments_accepted"),
                    F.coalesce("added", F.lit(0)).alias("appointments_added"),
                    "user_id").orderBy(F.col("appointments_accepted").desc(), F.col("account_created_at").desc(),
                                       "clinic_name", "staff_type")


def _activations(activations: DataFrame, key: str) -> DataFrame:
    """Latest activation date of each doctor or clinic."""
    return (activations.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"))
            .agg(F.to_date(F.max("updated_at")).alias("activation_date")))


def active_accounts(doctors: DataFrame, admins: DataFrame, admin_clinic: DataFrame, admin_doctor: DataFrame,
                    clinics: DataFrame, users: DataFrame, activations: DataFrame,
                    exceptions: DataFrame | None = None) -> DataFrame:
    """Census of active accounts in five branches, duplicates removed: managers,
    clinic secretaries, standalone doctors' secretaries, doctors and clinics,
    each with creation and activation dates.

    ``doctors``: id, user_id, display_name, status, type; ``admins``: id,
    user_id, display_name, type; ``admin_clinic``: admin_id, clinic_id,
    status, updated_at; ``admin_doctor``: admin_id, doctor_id, status,
    updated_at; ``activations``: doctor_id or clinic_id, updated_at.
    """
    created = users.select(F.col("id").alias("user_id"), F.to_date("created_at").alias("create_date"))
    active_docs = exclude_listed(doctors.where(F.col("status") == "active"), exceptions, {"doctor": "id"})
    active_clinics = exclude_listed(clinics.where(F.col("status") == "active"), exceptions, {"clinic": "id"})
    doc_act = _activations(activations, "doctor_id")

    def out(df, kind, id_suffix, table):
        return df.select(F.col("display_name").alias("name"), "id", F.lit(kind).alias("account_type") if isinstance(kind, str) else kind.alias("account_type"),
                         concat_fields([F.col("id").cast("string"), id_suffix]).alias("account_key"), "create_date",
                         "activation_date", F.lit(table).alias("table_name"),
                         F.when(F.col("activation_date").isNotNull(), F.lit("Yes")).otherwise(F.lit("No"))
                         .alias("has_activation_date"))

    docs = active_docs.join(created, "user_id", "left").join(doc_act, "id", "left")
    managers = out(docs.where(F.col("type") == "manager"), "Manager", F.col("type"), "nondoctor")
    labels = None
    for code, label in cfg.DOCTOR_TYPE_LABELS.items():
        labels = F.when(F.col("type") == code, F.lit(label)) if labels is None else labels.when(F.col("type") == code, F.lit(label))
    doctor_rows = out(docs.where(F.col("type") != "manager"), labels, F.col("type"), "doctor")
    adm = admins.join(created, "user_id", "left")
    clinic_sec = (admin_clinic.where(F.col("status") == "active")
                  .join(active_clinics.select(F.col("id").alias("clinic_id")), "clinic_id")
                  .join(adm.withColumnRenamed("id", "admin_id"), "admin_id")
                  .select(F.col("admin_id").alias("id"), "display_name", "type", "create_date",
                          F.to_date("updated_at").alias("activation_date")))
    secretaries = out(clinic_sec, "Secretary", F.col("type"), "nondoctor")
    solo_sec = (admin_doctor.where(F.col("status") == "active")
                .join(active_docs.select(F.col("id").alias("doctor_id")), "doctor_id")
                .join(adm.withColumnRenamed("id", "admin_id"), "admin_id")
                .select(F.col("admin_id").alias("id"), "display_name", "create_date",
                        F.to_date("updated_at").alias("activation_date")))
    standalone = out(solo_sec, "Secretary", F.lit("Secretary"), "nondoctor_standalone")
    cl = (active_clinics.join(_activations(activations, "clinic_id"), "id", "left")
          .select("id", F.col("name").alias("display_name"), F.lit(None).cast("date").alias("create_date"),
                  "activation_date"))
    clinic_rows = out(cl, "Clinic", F.lit("clinic"), "clinic")
    return reduce(DataFrame.unionByName, [managers, secretaries, standalone, doctor_rows, clinic_rows]).distinct()


def weekly_capacity(doctors: DataFrame, doctor_clinic: DataFrame, clinics: DataFrame, users: DataFrame,
                    schedules: DataFrame, test_doctors: list[str], test_clinics: list[str],
                    days: list[str] | None = None) -> DataFrame:
    """Slots per weekday and per week for each doctor and clinic.

    A weekday cell of ``schedules`` (doctor_id plus one JSON text column per
    day) counts the sum of its JSON leaf values (the first record of an
    array); an empty cell stays NULL and the week sums the days with NULL
    as 0.  A doctor with several roles at a clinic has one row, as owner if
    one of them is that.  Doctors and clinics whose name matches one of the
    given LIKE patterns (case ignored) are test entries and left out.
    """
    days = days or cfg.SCHEDULE_DAYS
    bad_doc = reduce(lambda a, b: a | b, [F.lower("doctor_name").like(p) for p in test_doctors], F.lit(False))
    bad_clinic = reduce(lambda a, b: a | b, [F.lower("clinic_name").like(p) for p in test_clinics], F.lit(False))
    d = doctors.select(F.col("id").alias("doctor_id"), F.col("display_name").alias("doctor_name"),
                       F.col("status").alias("doctor_status"), "user_id")
    c = clinics.select(F.col("id").alias("clinic_id"), F.col("name").alias("clinic_name"),
                       F.col("status").alias("clinic_status"))
    u = users.select(F.col("id").alias("user_id"), F.col("phone_number").alias("doctor_phone"))
    members = doctor_clinic.groupBy("doctor_id", "clinic_id").agg(F.min("role").alias("doctor_role"))
    x = (members.join(d, "doctor_id")
         .join(c, "clinic_id").join(u, "user_id", "left").join(schedules, "doctor_id", "left"))
    x = x.where(~F.coalesce(bad_doc, F.lit(False)) & ~F.coalesce(bad_clinic, F.lit(False)))
    slots = [sum_json_values(F.col(day)).alias(day) for day in days]
    x = x.select("doctor_id", "doctor_name", "doctor_status", "doctor_phone", "doctor_role", "clinic_id",
                 "clinic_name", "clinic_status", *slots)
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(day), F.lit(0.0)) for day in days])
    return x.withColumn("week_slots", total)


def doctor_utilisation(doctors: DataFrame, appointments: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Bookable slots and bookings per doctor and month.

    ``doctors`` has ``id`` and a schedule column per weekday, Monday first.  A
    doctor has a row for every month in which any doctor has a booking.  The
    present schedule is taken for all months; a day without a readable one has
    no slots, and a month without slots no utilisation."""
    days = days or cfg.SCHEDULE_DAYS
    week = F.array(*[F.coalesce(sum_json_values(F.col(day)), F.lit(0.0)).cast("bigint") for day in days])
    schedules = materialize(doctors.select(F.col("id").alias("doctor_id"), week.alias("week")))
    booked = appointments.where((F.col("status") == "approve") & F.col("start_time").isNotNull()).join(
        schedules.select("doctor_id"), "doctor_id", "left_semi").groupBy("doctor_id", month_of("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("booked"))
    booked = materialize(booked)
    # One row holds all months, of which there are few.
    months = booked.agg(F.array_sort(F.collect_set("month")).alias("months")).withColumn("one", F.lit(1))
    every = schedules.withColumn("one", F.lit(1)).join(F.broadcast(months), "one").select("doctor_id", "week", F.explode("months").alias("month"))
    dates = F.sequence("month", F.last_day("month"))
    slots = F.aggregate(dates, F.lit(0).cast("bigint"), lambda total, day: total + F.get("week", F.weekday(day)))
    return every.select("doctor_id", "month", slots.alias("slots")).join(booked, ["doctor_id", "month"], "left").select(
        "doctor_id", "month", "slots", F.coalesce("booked", F.lit(0)).alias("booked"),
        F.try_divide(F.coalesce("booked", F.lit(0)).cast("double"), F.col("slots").cast("double")).alias("utilisation"))
