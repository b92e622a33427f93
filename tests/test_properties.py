"""Property checks: AUC equals brute-force pair counting whatever the data or partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanlens.operators import evaluation as ev

ROWS = st.lists(
    st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 1.0]), st.integers(0, 1)), min_size=2, max_size=40
)


def _pairs(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y != 1]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5), split=st.booleans())
def test_auc_is_pair_counting(spark, rows, parts, split):
    df = spark.createDataFrame([("g", i, y, s) for i, (s, y) in enumerate(rows)], "g string, id long, label long, score double")
    got = ev.roc_auc(df.repartition(parts), ["g"], label="label", split_rows=2 if split else 10**9).collect()[0]["auc"]
    expect = _pairs(rows)
    assert (got is None and expect is None) or abs(got - expect) < 1e-12
