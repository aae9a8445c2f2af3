import pytest

from tests.helpers import raw_frame
from tillroll.operators.profiling import profile_anomalies, profile_missing, profile_overview

# Made-up invoice lines covering each cleaning rule; padding is part of the value.
DIRTY = [
    ("1001", "85001a", " RED T-LIGHT ", 6, "2010-12-01 08:26:00", 2.55, "00101", "EIRE"),
    ("1001", "85001a", " RED T-LIGHT ", 6, "2010-12-01 08:26:00", 2.55, "00101", "EIRE"),
    ("1001", "85001A", "RED T-LIGHT", 6, "2010-12-01 08:26:00", 2.55, "00101", "EIRE"),
    ("C1002", "85001A", "RED T-LIGHT", -6, "2010-12-02 09:00:00", 2.55, "00101", "EIRE"),
    ("1003", "22001", "MUG", 1, "2010-12-03 10:00:00", 1.25, None, "France"),
    ("1004", "22001", "MUG", 0, "2010-12-03 11:00:00", 1.25, "00103", "France"),
    ("1005", "22001", "MUG", 1, "2010-12-03 12:00:00", 0.0, "00103", "France"),
    ("1006", "22001", "MUG", 1, "not a date", 1.25, None, "France"),
    ("c1007", "22002", "KID'S MUG", 2, "2011-01-01 18:00:00", 1.25, "00102", "RSA"),
    ("1008", "22003", None, 1, "2011-01-03 09:00:00", 0.545, "00102", "USA"),
]


@pytest.fixture()
def dirty(spark):
    return raw_frame(spark, DIRTY)


def test_profiles(dirty):
    over = profile_overview(dirty).first()
    assert over.total_rows == 10 and over.column_count == 8 and over.cancelled_lines == 1
    assert over.unique_invoices == 8 and over.unique_customers == 3 and over.unique_countries == 4
    assert str(over.first_date) == "2010-12-01 08:26:00" and str(over.last_date) == "2011-01-03 09:00:00"
    missing = {r.column: r.nulls for r in profile_missing(dirty).collect()}
    assert missing == {"description": 1, "customer_id": 2}
    anomalies = profile_anomalies(dirty).first()
    assert (anomalies.negative_quantity, anomalies.nonpositive_price, anomalies.duplicate_rows) == (1, 1, 1)
