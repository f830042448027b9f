"""Property tests: random small dirty tables give the same results in Spark
as a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from leavewise.operators.cleaning import silver_records
from leavewise.operators.intervals import merged_leave_spans, overlapping_periods
from leavewise.schemas import LEAVE_RECORDS_SCHEMA, RECORD_COLUMNS

BASE = dt.date(2024, 1, 1)
dates = st.one_of(st.none(), st.integers(0, 40).map(lambda d: BASE + dt.timedelta(days=d)))
# Made-up records from small domains, so repeats, overlaps and nulls are common.
records = st.tuples(
    st.one_of(st.none(), st.integers(1, 3)),
    st.sampled_from(["A", "a", "B", None]),
    st.sampled_from(["TI", "RH", None]),
    dates,
    dates,
    st.one_of(st.none(), st.integers(-1, 5)),
    st.sampled_from(["ativo", "inativo"]),
)
tables = st.lists(records, min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([r + (t, "f") for r in rows], LEAVE_RECORDS_SCHEMA)


def _silver_py(rows):
    out = set()
    for r in rows:
        if all(v is None for v in r):
            continue
        r = r[:5] + (0 if r[5] is None else r[5],) + r[6:]
        eid, _, _, s, e, a, _ = r
        if eid is None or s is None or e is None:
            continue
        days = (e - s).days + 1
        if (days - a) * 8 >= 0:
            out.add(r + (days, float((days - a) * 8)))
    return out


@SETTINGS
@given(tables)
def test_spans_and_overlaps_match_python(spark, rows):
    silver = silver_records(_df(spark, rows))
    valid = [r for r in _silver_py(rows) if r[4] >= r[3]]
    days = defaultdict(set)
    for r in valid:
        days[r[0]].update(r[3] + dt.timedelta(days=i) for i in range((r[4] - r[3]).days + 1))
    spans = set()
    for eid, ds in days.items():
        ordered = sorted(ds)
        start = prev = ordered[0]
        for d in ordered[1:] + [None]:
            if d is None or (d - prev).days > 1:
                n = sum(1 for r in valid if r[0] == eid and r[3] <= prev and r[4] >= start)
                spans.add((eid, start, prev, (prev - start).days + 1, n))
                start = d
            prev = d if d is not None else prev
    assert {tuple(r) for r in merged_leave_spans(silver).collect()} == spans

    expected = {}
    for r in valid:
        shared = [min(r[4], o[4]).toordinal() - max(r[3], o[3]).toordinal() + 1
                  for o in valid if o is not r and o[0] == r[0] and o[3] <= r[4] and o[4] >= r[3]]
        if shared:
            expected[r[:7]] = (len(shared), max(shared))
    got = {tuple(x[:7]): (x.overlaps, x.max_shared_days) for x in overlapping_periods(silver).collect()}
    assert got == expected
    assert [c for c in RECORD_COLUMNS] == list(overlapping_periods(silver).columns[:7])


field_text = st.text(alphabet=st.sampled_from(list('ab ,"ç1-')), max_size=6)
