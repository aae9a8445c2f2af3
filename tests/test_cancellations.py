"""Cancellation rates and the monthly product trend on small hand-made lines."""

from decimal import Decimal

from tests.helpers import raw_frame
from tillroll.operators.cancellations import cancellation_rate, product_cancellation_rate
from tillroll.operators.products import monthly_product_trend

D = Decimal

# Made-up invoice lines: (invoice, stockcode, description, quantity, time, price, customer, country).
LINES = [
    ("C1", "a1 ", "Mug", -2, "2011-01-05 10:00:00", 1.5, "1", "UK"),
    ("C1", "a1 ", "Mug", -2, "2011-01-05 10:00:00", 1.5, "1", "UK"),  # exact repeat, counted once
    ("1001", "A1", "Mug", 4, "2011-01-03 09:00:00", 1.5, "1", "UK"),
    ("1002", "A1", "Mug", 6, "2011-01-04 09:00:00", 1.5, None, "UK"),  # no customer: still a sale
    ("c5", "A1", "Mug", 3, "2011-01-04 09:00:00", 1.5, "1", "UK"),  # lower-case c is not a cancellation
    ("c6", "A1", "Mug", -3, "2011-01-04 09:00:00", 1.5, "1", "UK"),  # neither sale nor cancellation
    ("C2", "B2", "Jug", -1, "2011-02-01 10:00:00", 2.0, "2", "UK"),  # month without sales
    ("C3", "B2", "Jug", -1, "2011-02-30 10:00:00", 2.0, "2", "UK"),  # impossible date
    ("C4", "B2", "Jug", -1, "2011-02-02 10:00:00", 0.0, "2", "UK"),  # zero price
    ("1003", "B2", "Jug", 1, "2011-02-03 10:00:00", float("nan"), "2", "UK"),  # price not a number
    (None, "B2", "Jug", 2, "2011-03-01 10:00:00", 2.0, "2", "UK"),  # null invoice: a sale
    ("C7", "B2", "Jug", -1, "2011-03-02 10:00:00", 2.0, "2", "UK"),
    ("C7", "B2", "Jug", -2, "2011-03-02 11:00:00", 2.0, "2", "UK"),
    ("C8", "C3", "Cup", 5, "2011-03-02 10:00:00", 1.0, "3", "UK"),  # cancellation number, positive quantity
]


def test_monthly_cancellation_rate(spark):
    got = [tuple(r) for r in cancellation_rate(raw_frame(spark, LINES)).collect()]
    assert got == [
        (2011, 1, 3, 13, D("19.50"), 1, 1, 2, D("3.00"), D("15.38"), D("15.38")),
        (2011, 2, 0, 0, D("0.00"), 1, 1, 1, D("2.00"), None, None),
        (2011, 3, 1, 2, D("4.00"), 2, 1, 3, D("6.00"), D("150.00"), D("150.00")),
    ]


def test_product_cancellation_rate(spark):
    got = [tuple(r) for r in product_cancellation_rate(raw_frame(spark, LINES)).collect()]
    assert got == [
        ("B2", 1, 2, D("4.00"), 3, 2, 4, D("8.00"), D("200.00"), D("200.00")),
        ("A1", 3, 13, D("19.50"), 1, 1, 2, D("3.00"), D("15.38"), D("15.38")),
    ]


def test_line_value_rounds_pence_half_to_even(spark):
    lines = [
        ("1", "A", "Mug", 1, "2011-01-01 10:00:00", 0.125, "1", "UK"),
        ("C1", "A", "Mug", -1, "2011-01-02 10:00:00", 0.135, "1", "UK"),
    ]
    row = cancellation_rate(raw_frame(spark, lines)).first()
    assert (row["sold_revenue"], row["cancelled_revenue"]) == (D("0.12"), D("0.14"))
