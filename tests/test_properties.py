"""Property checks of the allocation rules over generated labels and amounts."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelkit.functions.allocation import credit_sql

LABELS = st.one_of(
    st.none(),
    st.sampled_from(["Team", "Share", "Meet", "Not Specified", "team", " Team", "Team and Share", "Meet & Share", "other"]),
    st.text(alphabet="abcdeTSM ", max_size=12),
)
AMOUNTS = st.decimals(min_value=Decimal("-1000"), max_value=Decimal("100000"), places=2, allow_nan=False)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(LABELS, AMOUNTS), min_size=1, max_size=30))
def test_credits_conserve_the_amount_or_are_all_null(spark, rows):
    df = spark.createDataFrame(rows, "label string, amount decimal(18,2)")
    for policy in ("exact_strict", "exact_fallback", "contains_strict"):
        credited = df.withColumn("credits", F.expr(credit_sql("label", "amount", policy)))
        for r in credited.collect():
            values = [c["value"] for c in r.credits]
            if all(v is None for v in values):
                assert policy != "exact_fallback"
                continue
            assert all(v is not None for v in values)
            assert sum(values) == r.amount
