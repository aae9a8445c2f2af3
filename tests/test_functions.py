import random
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tillroll.functions.money import rounded_ratio


def test_rounded_ratio_is_exact_half_away(spark):
    rng = random.Random(3)
    cases = [(Decimal(rng.randint(-10**7, 10**7)) / 100, rng.randint(1, 999)) for _ in range(400)]
    cases += [(Decimal("3.05"), 2), (Decimal("-3.05"), 2), (Decimal("0.00"), 5)]
    df = spark.createDataFrame(cases, "a decimal(18,2), b long")
    got = [r.x for r in df.select(rounded_ratio(F.col("a"), F.col("b"), 2).alias("x")).collect()]
    want = [(abs(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) * (1 if a >= 0 else -1) for a, b in cases]
    assert got == want
