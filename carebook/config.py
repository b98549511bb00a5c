"""Business rule tables.

Values here must match the business's own reporting rules exactly (labels,
codes, keyword lists).  They are plain data so that a deployment can
override any of them by passing its own dict or list to the operators.
"""

from __future__ import annotations

# Brand word used in test-booking and internal-order screens.
BRAND_WORD = "avenca"

# Patient gender codes.
GENDER_CODES = {1: "Male", 2: "Female", 3: "Other"}

# Request status for appointments, by raw status (rules are applied in order
# in plans.booking; these are the literal labels).
CONFIRMED = "Confirmed"
UNCONFIRMED = "Unconfirmed"
WAITING_STATUSES = ["request", "on-hold"]
AUTO_REJECTED = "Auto rejected"
PATIENT_CANCELLED_BEFORE = "Patient cancelled (before confirmed)"
PATIENT_CANCELLED_AFTER = "Patient cancelled (after confirmed)"
DOCTOR_REJECTED = "Doctor rejected"
DOCTOR_CANCELLED = "Doctor cancelled"
AUTO_REJECT_MEMO_MARK = "auto_rejected"

# Show status of confirmed appointments by the is_show code.
SHOW_LABELS = {"1": "Show", "0": "No Show"}
SHOW_PENDING = "Pending"

# Payment labels in the invoice roll-up; NULL becomes the null label.
ROLLUP_PAYMENT_LABELS = {
    "momo": "Momo",
    "zalopay": "Zalopay", "zalopay_atm": "Zalopay", "zalopay_cc": "Zalopay",
    "onepay": "Onepay", "onepay_atm": "Onepay",
    "bank_transfer": "Bank transfer", "mpp_guaranteed": "Bank transfer", "local_banking": "Bank transfer",
    "free_paid": "Free",
    "cash_on_delivery": "Cash",
}
ROLLUP_PAYMENT_NULL = "No info"

# Payment labels in the booking ledger: exact codes, then code prefixes.
LEDGER_PAYMENT_LABELS = {
    "momo": "Momo",
    "internet_banking": "Zalopay",
    "local_banking": "Bank Transfer",
    "mpp_guaranteed": "MPP",
    "free_paid": "Free",
}
LEDGER_PAYMENT_PREFIXES = {"zalopay": "Zalopay", "onepay": "Onepay"}
LEDGER_PAYMENT_NULL = "At Clinic"

# Payment labels in the shop ledger.
SHOP_PAYMENT_LABELS = {
    "onepayvn": "OnePay", "onepayus": "OnePay",
    "cheque": "Bank Transfer",
    "cod": "COD",
    "other": "Other",
}
SHOP_PAYMENT_NULL = ""

# Cost model of the invoice roll-up: clinics with a fixed PCR home-test cost.
FIXED_COST_CLINICS = [684, 744]
FIXED_COST_SERVICE_TYPE = "at_home"
FIXED_COST_SERVICE_MARK = "PCR"
DEFAULT_COST_RATE = 90
TELEMEDICINE = "telemedicine"

# Booking report type by clinic cluster.
CARE_CLUSTER = 299
INTERNAL_CLINIC = 615
CARE_CLINICS = [684, 744, 760, 761]
ACTUAL_STATUS_MARKS = ["Confirmed", "Auto rejected"]

# Lab status labels parsed from the finance JSON.
LAB_STATUS_LABELS = {
    "waiting_for_sample": "Waiting For Sample",
    "sent_to_lab": "Sent To Lab",
    "lab_result_received": "Lab Result Received",
    "result_uploaded": "Result Uploaded",
}

# Shop report type by order status substring, first match wins.
SHOP_REPORT_TYPES = [
    ("Cares Actual", ["completed", "tele-pending", "customer-testing", "outfordelivery", "lab-testing"]),
    ("Cares Adjustment", ["failed", "cancelled", "refunded", "cod-rejected", "processing", "pending", "on-hold"]),
    ("None Adjustment", ["auto-draft", "trash"]),
]

# Shop delivery status by order status substring, first match wins.
DELIVERY_STATUSES = [
    ("Pending", ["outfordelivery", "processing"]),
    ("Show", ["completed", "tele-pending", "customer-testing"]),
]

# Order meta keys kept for the wide order header (prefixes, then a contained key).
ORDER_META_PREFIXES = ["_billing_", "_shipping_", "_name_", "_order_", "_payment", "_paid", "_refund"]
ORDER_META_CONTAINS = ["_customer_user"]

# Order header columns: output name -> meta key.
ORDER_META_COLUMNS = {
    "billing_first_name": "_billing_first_name",
    "billing_last_name": "_billing_last_name",
    "billing_email": "_billing_email",
    "billing_phone": "_billing_phone",
    "billing_company": "_billing_company",
    "shipping_first_name": "_shipping_first_name",
    "shipping_last_name": "_shipping_last_name",
    "shipping_company": "_shipping_company",
    "shipping_address_1": "_shipping_address_1",
    "shipping_city": "_shipping_city",
    "customer_user": "_customer_user",
    "payment_method": "_payment_method",
    "paid_date": "_paid_date",
    "order_currency": "_order_currency",
    "order_shipping": "_order_shipping",
    "order_shipping_tax": "_order_shipping_tax",
    "refund_amount": "_refund_amount",
    "refund_reason": "_refund_reason",
}

# Product meta keys kept: any containing one of these words, except fb_ keys.
PRODUCT_META_WORDS = ["price", "stock", "tax", "review", "rating", "attribute", "name", "sales"]
PRODUCT_META_EXCLUDE_PREFIXES = ["fb_"]
PRODUCT_META_COLUMNS = {
    "regular_price": "_regular_price",
    "sale_price": "_sale_price",
    "stock": "_stock",
    "stock_status": "_stock_status",
    "tax_status": "_tax_status",
    "tax_class": "_tax_class",
    "average_rating": "_wc_average_rating",
    "review_count": "_wc_review_count",
    "name_en": "name_en",
    "name_vi": "name_vi",
    "total_sales": "total_sales",
}

# Values of order items and their meta keys.
ITEM_META_COLUMNS = {
    "product_id": "_product_id",
    "variation_id": "_variation_id",
    "qty": "_qty",
    "line_subtotal": "_line_subtotal",
    "line_total": "_line_total",
    "total_tax": "total_tax",
    "method_id": "method_id",
    "cost": "cost",
    "nurse_fee_amount": "_nurse_fee_amount",
}

# Coupon meta keys ignored (prefixes).
COUPON_META_DROP_PREFIXES = ["_edit", "_wp_", "_maybe_used_by_"]

# Internal/test shop orders (shop ledger): words in lower-cased fields.
INTERNAL_ORDER_NAME_WORD = "test"
INTERNAL_ORDER_COMPANY_WORDS = [BRAND_WORD, "test"]
INTERNAL_ORDER_BILLING_COMPANY_WORD = "abcd"

# Shop SKU prefixes: a product id containing the marker goes to the first unit.
SKU_MARKER = "163"
SKU_MARKED_PREFIX = "684"
SKU_DEFAULT_PREFIX = "744"

# Follow-up reminder groups: (group, lower-case keywords, days), first match wins.
FOLLOWUP_GROUPS = [
    ("ED", ["cương dương"], 30),
    ("Hormone Women", ["hormone panel for women", "nội tiết tố nữ giới"], 90),
    ("STD", ["std"], 90),
    ("HIV", ["hiv"], 60),
    ("Covid", ["cov"], 9999),
    ("Dengue", ["dengue", "sốt xuất huyết"], 9999),
    ("Birth Control", ["birth"], 60),
]
FOLLOWUP_DEFAULT = ("Other", 90)

# Customer key (order feed): phone replacements by leading digits.
CUSTOMER_KEY_PREFIXES = [("(0|9|84)", "(+84)"), ("44", "(+44)"), ("19", "(+19)")]

# Phone key: default national calling code.
HOME_CALLING_CODE = "84"

# Country calling codes assigned by the ITU, by their leading digits: what may follow them.
CALLING_CODES = {
    "": "1 7", "2": "0 7", "21": "1 2 3 6 8", "22": "0 1 2 3 4 5 6 7 8 9", "23": "0 1 2 3 4 5 6 7 8 9", "24": "0 1 2 3 4 5 6 7 8 9",
    "25": "0 1 2 3 4 5 6 7 8", "26": "0 1 2 3 4 5 6 7 8 9", "29": "0 1 7 8 9",
    "3": "0 1 2 3 4 6 9", "35": "0 1 2 3 4 5 6 7 8 9", "37": "0 1 2 3 4 5 6 7 8 9", "38": "0 1 2 3 5 6 7 9",
    "4": "0 1 3 4 5 6 7 8 9", "42": "0 1 3",
    "5": "1 2 3 4 5 6 7 8", "50": "0 1 2 3 4 5 6 7 8 9", "59": "0 1 2 3 4 5 6 7 8 9",
    "6": "0 1 2 3 4 5 6", "67": "0 2 3 4 5 6 7 8 9", "68": "0 1 2 3 5 6 7 8 9", "69": "0 1 2",
    "8": "1 2 4 6", "80": "0 8", "85": "0 2 3 5 6", "87": "0 8", "88": "0 1 2 3 6",
    "9": "0 1 2 3 4 5 8", "96": "0 1 2 3 4 5 6 7 8", "97": "0 1 2 3 4 5 6 7 9", "99": "2 3 4 5 6 8",
}

# Test booking screens (lower-cased substrings / regexes).
TEST_REQUESTER_WORD = "demo"
TEST_SYMPTOM_PATTERNS = ["demo", "test booking", BRAND_WORD + ".*test"]
TEST_PATIENT_WORDS = ["test", "demo"]

# Teleconsultation report: default clinic.
TELECONSULT_CLINIC = 112

# Accounting sheet fee receiver: the clinic whose fees go to named staff, and
# (lower-case regex on the reason text, receiver) rules where the later rule
# wins.  Empty by default: receivers are people and belong to a deployment's
# own configuration.
FEE_RECEIVER_CLINIC: int | None = None
FEE_RECEIVER_DEFAULT = "0"
FEE_RECEIVER_RULES: list[tuple[str, str]] = []

# Weekday columns of a doctor's schedule row.
SCHEDULE_DAYS = ["mon", "tue", "wed", "thurs", "fri", "sat", "sun"]
# Doctor account types and their census labels.
DOCTOR_TYPE_LABELS = {"non_user": "Non User", "normal": "Staff", "standalone": "Standalone"}

# Product catalogue: kinds of product that a listing puts before the name.
PRODUCT_KINDS = ["Thuốc nhỏ mắt", "Thuốc", "Viên uống", "Kem bôi"]
