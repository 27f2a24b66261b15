import datetime as dt

from helpers import event_line, write_table

from quarry.operators import events as ev
from quarry.plans import events

# Made-up log lines exercising the cleaning and validity rules.
NAMES = [("event", "value"), ("Mother's Day", "2"), ("MOTHERS   day!", "3"), ("Check-in", "1.5"),
         ("checkin", "2.5"), ("checkin", ""), ("[?]", "9"), ("Event", "4"), ("snake_case", "-2.5"),
         ("Café", "1")]


def _lines(spark, tables_dir):
    at = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [(i + 1, "collector-000/2026-03-01/batch-000000.csv", i + 1, at, event_line(n, v))
            for i, (n, v) in enumerate(NAMES)]
    rows.append((99, "collector-000/2026-03-01/batch-000000.csv", 99, at, "short,line"))
    write_table(spark, tables_dir, "event_lines", rows)


def test_sum_average(spark, tables_dir):
    _lines(spark, tables_dir)
    got = {r.event: (r.total, r.avg_value) for r in events.event_sum_average_job(spark, tables_dir).collect()}
    assert got == {"caf": (1.0, 1.0), "checkin": (4.0, 2.0), "mothers day": (5.0, 2.5),
                   "snake_case": (-2.5, -2.5)}


def test_count_rounded_average(spark, tables_dir):
    _lines(spark, tables_dir)
    got = {r.event: (r.n, r.avg_value) for r in events.event_count_rounded_average_job(spark, tables_dir).collect()}
    assert got == {"caf": (1, 1.0), "checkin": (2, 2.5), "event": (1, 4.0), "mothers day": (2, 2.5),
                   "snake_case": (1, -2.0)}


def test_quarantine_reasons(spark, tables_dir):
    _lines(spark, tables_dir)
    got = {r.line_id: r.reason for r in events.event_line_quarantine(spark, tables_dir).collect()}
    assert got == {1: "header", 6: "bad_value", 7: "empty_name", 8: "header", 99: "short"}


def test_key_laws(spark, small_dir):
    rows = events.event_key_cleaning(spark, small_dir).collect()
    for r in rows:
        k = r.event_key
        assert k == k.strip() and "  " not in k and k == k.lower()
        assert "-" not in k and "'" not in k and all(ord(c) < 128 for c in k)


def test_approximate_quantiles_are_observed_values(spark, small_dir):
    q = {r.event: r for r in events.event_value_quantiles_approx(spark, small_dir).collect()}
    parsed = events.parsed_event_table(spark, small_dir).collect()
    values = {}
    for r in parsed:
        values.setdefault(r.event, []).append(r.value)
    for name, vs in values.items():
        vs.sort()
        n = len(vs)
        for quant, got in ((0.5, q[name].p50), (0.95, q[name].p95)):
            assert got in vs
            assert sum(v <= got for v in vs) >= (quant - 0.01) * n
            assert sum(v >= got for v in vs) >= (1 - quant - 0.01) * n


def test_variants_without_spread_have_no_t(spark):
    rows = [("x", "A", 0.1), ("x", "A", 0.1), ("x", "A", 0.1), ("x", "B", 0.3), ("x", "B", 0.3), ("y", "A", 1.0), ("y", "A", 3.0),
            ("y", "B", 5.0), ("y", "B", 5.0), ("y", "b", 90.0), ("z", "A", 1.0), ("z", "B", 1.0), ("z", "B", 2.0)]
    got = {r.event: r for r in ev.compare_variants(spark.createDataFrame(rows, "event string, variant string, value double")).collect()}
    assert set(got) == {"x", "y"} and got["x"].t is None and (got["x"].n_a, got["x"].n_b) == (3, 2)
    assert (got["y"].mean_a, got["y"].mean_b, got["y"].t) == (2.0, 5.0, 3.0)
